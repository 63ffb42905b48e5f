"""Scores texts with a language model that mixes the guesses of several bit predictors.

The model spells a text bit by bit. Each predictor has seen how often a bit was 1
after its own context: the last one, two or three bytes of the word, the word so
far, and the word before (or a longer stretch, once the word has begun). Contexts
are hashed into one table of counts. A logistic mixer, whose weights are chosen by how
much the predictors have seen, combines the guesses, and a last table corrects
probabilities that turned out too high or too low. Mixer and corrections learn
online, as each task reads its share of the corpus, and are then averaged.

Words repeat, so a distinct word is spelled once for the whole corpus and counts as
often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.term_matrix import Numbers, from_planes, one_row, planes, slices, write_shards
from stageflow.session import cut_lineage

PREDICTORS = 5
# Each has a quarter of the table, but for the two shortest contexts, which share one.
# So contexts that overfill theirs do not blur the others.
QUARTERS = (0, 0, 1, 2, 3)
# Slots of the table: so many for each distinct word, between these bounds.
SLOTS_PER_WORD, LEAST_SLOTS, MOST_SLOTS = 16, 1 << 16, 1 << 22
COUNT_BLOCK = 1 << 14
# Words are spelled in stretches of at most so many bytes, and about so many at once.
STRETCH, SPELLED = 1024, 1 << 12
# Words see the one before up to this byte; from there on a stretch of four bytes.
OPENING = 2
PRIOR, RATE, KEPT = 0.1, 0.3, 0.98
GATES = 15
LEVELS = 25
SHARD_BYTES = 20 << 20
FOUND = np.dtype([("at", "<i4"), ("log2", "<f4"), ("count", "<i8")])
FOUND_ROWS = 1 << 20
END = b"\n"
MIX = np.random.default_rng(11).integers(1, 1 << 62, PREDICTORS + 2, dtype=np.uint64) * 2 + 1
POWERS = np.cumprod(np.full(STRETCH + 2, MIX[-1], np.uint64))


@dataclass
class Model:
    """Counts of 0 and 1 by slot, the mixer's weights by gate, and corrections by bits so far and level."""

    slots: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


@dataclass
class Bits:
    """Bits of some stretches (one row a byte): whose they are, their value, place in the byte, and slots."""

    owner: np.ndarray
    value: np.ndarray
    node: np.ndarray
    slots: list[np.ndarray]


def spell(parts: list[bytes], skip: np.ndarray, before: np.ndarray, n_slots: int) -> Iterator[Bits]:
    """The bits of the parts, each from its byte ``skip`` on, with the slots of their contexts.

    ``before`` stands for what precedes a part, and is 0 where that does not count.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SPELLED)) + 1
    shift = np.uint64(64 - n_slots.bit_length() + 3)
    for a, z in zip([0, *cuts], [*cuts, len(parts)]):
        raw = np.frombuffer(b"".join(parts[a:z]), np.uint8)
        n = sizes[a:z]
        first, owner = np.repeat(np.cumsum(n) - n, n), np.repeat(np.arange(a, z), n)
        at, x = np.arange(len(raw)) - first, raw.astype(np.uint64) + 1
        back = [np.zeros_like(x)]
        for k in range(1, 5):
            last = np.zeros_like(x)
            last[k:] = x[:-k]
            last[at < k] = 0
            back.append(back[-1] << np.uint64(9) | last)
        term = x * POWERS[at]
        so_far = np.cumsum(term) - term
        so_far -= so_far[first]
        contexts = [back[1], back[2], back[3], so_far,
                    np.where(before[owner] == 0, back[4], so_far + before[owner] * MIX[-1])]
        kept = at >= skip[owner]
        value = raw[kept].astype(np.int64)[:, None]
        node = (1 << np.arange(8)) | value >> np.arange(8, 0, -1)
        slots = []
        for k, context in enumerate(contexts):
            h = ((context[kept] + np.uint64(k + 1)) * MIX[k])[:, None] + node.astype(np.uint64) * MIX[PREDICTORS]
            slots.append(((h ^ h >> np.uint64(31)) * MIX[k] >> shift).astype(np.int64) + QUARTERS[k] * n_slots // 4)
        yield Bits(owner[kept], value >> np.arange(7, -1, -1) & 1, node, slots)


def guesses(model: Model, bits: Bits, unseen: int) -> tuple[np.ndarray, np.ndarray]:
    """What each predictor holds for 1 (log odds), and the gate of the mixer, for each bit.

    ``unseen`` is 1 to judge a bit by the counts without itself.
    """
    odds, seen = np.empty((PREDICTORS, *bits.value.shape), np.float32), []
    for k, slots in enumerate(bits.slots):
        n = model.slots.view(np.uint64)[slots].view(np.float32).reshape(*slots.shape, 2)
        ones = np.maximum(n[..., 1] - unseen * bits.value, 0)
        zeros = np.maximum(n[..., 0] - unseen * (1 - bits.value), 0)
        odds[k] = np.log((ones + PRIOR) / (zeros + PRIOR))
        seen.append(ones + zeros)
    return odds, np.digitize(seen[3], [1, 4, 32, 512]) * 3 + np.digitize(seen[4], [1, 16])


def mixed(model: Model, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mixer's log odds for 1, and their level in the table of corrections."""
    total = np.zeros(gate.shape, np.float32)
    for k in range(PREDICTORS):
        total += model.weights[gate, k] * odds[k]
    np.clip(total, -11.9, 11.9, out=total)
    return total, np.rint(total).astype(np.int64) + LEVELS // 2


def log2_of(model: Model, bits: Bits) -> np.ndarray:
    """Log2 of the probability of each byte."""
    total, level = mixed(model, *guesses(model, bits, 0))
    total = (total + model.refined[bits.node, level]) / 2
    return -np.logaddexp(0, np.where(bits.value, -total, total)).sum(1) / np.log(2)


def stretches(items: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """What is spelled for some items: bytes, where to begin, what precedes them, and whose they are.

    An item is a word, spelled from its third byte on, or a space and how one word
    ends and the next begins, of which the beginning is spelled.
    """
    out = []
    for i, item in enumerate(items):
        if item[:1] == b" ":
            code = int.from_bytes(item[1:], "little")
            out.append((END if code & 0xFFFF == END[0] else item[1:1 + OPENING], 0, (code >> 16) + 1, i))
        else:
            word = item + b" "
            out += [(word[at:at + STRETCH], 0 if at else OPENING, 0, i) for at in range(0, len(word), STRETCH)]
    parts, skip, before, owner = zip(*out)
    return list(parts), np.array(skip), np.array(before, np.uint64), np.array(owner)


def log2_of_items(model: Model, items: list[bytes]) -> np.ndarray:
    """Log2 of the probability of each item."""
    sums = np.zeros(len(items))
    if items:
        *spelled, owner = stretches(items)
        for bits in spell(*spelled, len(model.slots) // 2):
            np.add.at(sums, owner[bits.owner], log2_of(model, bits))
    return sums


def _in_turn(tokens: np.ndarray, sizes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each document, each one's number among the joints of neighbours, and these joints.

    ``edges`` has the beginning (low half) and ending (high half) of each word, those of the
    end last. A document begins as if it followed another's end.
    """
    full = np.full(len(tokens) + len(sizes), len(edges) - 1, np.int32)
    is_word = np.ones(len(full), bool)
    is_word[np.cumsum(sizes + 1) - 1] = False
    full[is_word] = tokens
    last = np.concatenate([[len(edges) - 1], full[:-1]])
    joints, joint = np.unique(edges[last] & np.uint32(0xFFFF0000) | edges[full] & np.uint32(0xFFFF),
                              return_inverse=True)
    return full, joint, joints


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SHARD_BYTES):
        numbers, found, sizes = Numbers(), [], []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode().lower().split()
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            sizes.append(len(words))
        words, tokens, sizes = list(numbers), np.concatenate(found), np.array(sizes)
        edges = np.array([int.from_bytes((w + b" ")[:OPENING] + w[-OPENING:], "little") for w in words]
                         + [END[0] << 16 | END[0]], np.uint32)
        full, joint, joints = _in_turn(tokens, sizes, edges)
        learn = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), sizes + 1)
        times = np.concatenate([np.bincount(full[learn], minlength=len(edges))[:-1],
                                np.bincount(joint[learn], minlength=len(joints))])
        docs = batch.drop_columns(["text"])
        yield one_row({
            "docs": pa.StructArray.from_arrays(docs.columns, docs.schema.names),
            "sizes": sizes.astype("<i4"), "tokens": planes(tokens), "edges": edges,
            "lengths": np.fromiter(map(len, words), "<i4", len(words)) + 1,
            "items": pa.array(words + [b" " + j.to_bytes(4, "little") for j in joints.tolist()], pa.binary()),
            "learned": pa.array(times, pa.int32())})


def _spelled(batches: Iterator[pa.RecordBatch], n_slots: int) -> Iterator[tuple[Bits, np.ndarray]]:
    """The bits of all items of some batches (item, count), and how often each bit occurs."""
    for batch in batches:
        if batch.num_rows:
            *spelled, owner = stretches(batch.column("item").to_pylist())
            times = batch.column("count").to_numpy().astype(np.float32)[owner]
            for bits in spell(*spelled, n_slots):
                yield bits, np.broadcast_to(times[bits.owner][:, None], bits.value.shape)


def count_contexts(items: DataFrame, n_slots: int) -> np.ndarray:
    """The counts of all slots from items and their number. Tasks add up theirs, then the sums of a block meet."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_slots, np.float32)
        for bits, times in _spelled(batches, n_slots):
            for slots in bits.slots:
                np.add.at(counts, (slots * 2 + bits.value).ravel(), times.ravel())
        blocks = counts.reshape(-1, 2 * COUNT_BLOCK)
        for i in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": [blocks[i].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                total = sums.setdefault(block, np.zeros(2 * COUNT_BLOCK, np.float32))
                total += np.frombuffer(counts.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()),
                                          "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})
    schema = "block int, counts binary"
    table = np.zeros((n_slots // COUNT_BLOCK, 2 * COUNT_BLOCK), np.float32)
    for row in items.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.float32)
    return table.ravel()


class Learner:
    """Learns the mixer's weights and the corrections from one block of bits after the other."""

    def __init__(self, model: Model):
        self.model = Model(model.slots, model.weights.copy(), model.refined)
        self.steep, self.seen = np.full((GATES, PREDICTORS), 1.0), np.zeros(GATES)
        self.ones, self.all = np.zeros((2, 256 * LEVELS))

    def learn(self, bits: Bits, times: np.ndarray) -> None:
        """Bits are judged by the counts without themselves, as if they had not been seen."""
        odds, gate = guesses(self.model, bits, 1)
        total, level = mixed(self.model, odds, gate)
        p, gate, cell = 1 / (1 + np.exp(-total)), gate.ravel(), (bits.node * LEVELS + level).ravel()
        error, spread = times * (bits.value - p), times * p * (1 - p)
        self.ones += np.bincount(cell, (times * bits.value).ravel(), len(self.ones))
        self.all += np.bincount(cell, times.ravel(), len(self.ones))
        self.seen += np.bincount(gate, times.ravel(), GATES)
        self.steep *= KEPT
        for k in range(PREDICTORS):
            self.steep[:, k] += np.bincount(gate, (spread * odds[k] ** 2).ravel(), GATES)
            self.model.weights[:, k] += RATE * np.bincount(gate, (error * odds[k]).ravel(), GATES) / self.steep[:, k]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights and ones with what they are to be divided by, once those of all tasks are added up."""
        return (np.concatenate([(self.model.weights * self.seen[:, None]).ravel(), self.ones]),
                np.concatenate([np.repeat(self.seen, PREDICTORS), self.all]))


def first_model(slots: np.ndarray) -> Model:
    """Equal weights, and corrections that change nothing."""
    return Model(slots, np.full((GATES, PREDICTORS), 1 / PREDICTORS, np.float32),
                 np.tile(np.arange(LEVELS) - LEVELS // 2, (256, 1)).astype(np.float32))


def averaged(start: Model, total: np.ndarray, n: np.ndarray) -> Model:
    """The model from the added up sums of all learners."""
    cut = GATES * PREDICTORS
    weights = np.where(n[:cut] > 0, total[:cut] / np.maximum(n[:cut], 1), start.weights.ravel())
    share = (total[cut:] + 20 / (1 + np.exp(-start.refined.ravel()))) / (n[cut:] + 20)
    return Model(start.slots, weights.reshape(GATES, PREDICTORS).astype(np.float32),
                 np.log(share / (1 - share)).reshape(256, LEVELS).astype(np.float32))


def train_mixer(items: DataFrame, slots: np.ndarray) -> Model:
    """Learns weights and corrections online in every task over all its items, then averages them."""
    start = first_model(slots)
    shared = items.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(shared.value)
        for bits, times in _spelled(batches, len(slots) // 2):
            learner.learn(bits, times)
        total, n = learner.sums()
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(n)), "total": total, "n": n})
    sums = items.mapInArrow(learn, "cell long, total double, n double").groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("cell").toPandas()
    return averaged(start, sums["total"].to_numpy(), sums["n"].to_numpy()) if len(sums) else start


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text by a model of those whose ``held_out`` is false.

    A-Z count as a-z, and white space only parts words. Returns the other columns with n_tokens
    (words, and one end), n_known (tokens that the learned texts hold), train_tokens
    (all tokens learned), base_score (log10 probability by smoothed token counts), score (that of
    the model) and bits_per_byte. Null texts are empty; a null ``held_out`` is learned from.
    """
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    others = docs.drop("text")
    shards = write_shards(docs.select(*others.columns, "text").mapInArrow(
        _tokenize, f"docs array<{others.schema.simpleString()}>, sizes binary, tokens binary, edges binary, lengths binary, "
        "items array<binary>, learned array<int>"), "token-shards")
    # Only distinct items of a shard are exchanged to add up their counts. Equal ones end up side by side.
    same = Window.partitionBy("item")
    items = cut_lineage(
        shards.select("shard", F.posexplode(F.arrays_zip("items", "learned")).alias("at", "i"))
        .select("shard", "at", F.col("i.items").alias("item"), F.col("i.learned").cast("long").alias("n"))
        .select("shard", "at", "item", F.sum("n").over(same).alias("count"),
                (F.min("shard").over(same) == F.col("shard")).alias("first")), "items")
    learned = items.where("first AND count > 0").select("item", "count")
    totals = learned.where(F.substring("item", 1, 1) != F.lit(b" ")).agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    ends = docs.where("NOT held_out").count()
    distinct, tokens = totals[0] + (ends > 0), totals[1] + ends

    n_slots = min(max(1 << int(SLOTS_PER_WORD * distinct).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    shared = docs.sparkSession.sparkContext.broadcast(train_mixer(learned, count_contexts(learned, n_slots)))

    def packed(rows: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """What was found for the items, together for each shard."""
        if rows:
            shard, found = map(np.concatenate, zip(*rows))
            order = np.argsort(shard, kind="stable")
            keys, first = np.unique(shard[order], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "shard": keys, "found": [x.tobytes() for x in np.split(found[order], first[1:])]})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            item = batch.column("item").dictionary_encode()
            found = np.empty(batch.num_rows, FOUND)
            found["at"], found["count"] = batch.column("at").to_numpy(), batch.column("count").to_numpy()
            found["log2"] = log2_of_items(shared.value, item.dictionary.to_pylist())[item.indices.to_numpy()]
            rows.append((batch.column("shard").to_numpy(), found))
            held += len(found)
            if held >= FOUND_ROWS:
                yield from packed(rows)
                rows, held = [], 0
        yield from packed(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in ({c: batch.column(c)[i] for c in batch.schema.names} for i in range(batch.num_rows)):
                sizes, edges = (np.frombuffer(row[c].as_buffer(), kind) for c, kind in (
                    ("sizes", "<i4"), ("edges", "<u4")))
                full, joint, _ = _in_turn(from_planes(row["tokens"].as_buffer()), sizes, edges)
                found = np.frombuffer(b"".join(row["known"].as_py()), FOUND)
                counts, weights = np.empty(len(found), np.int64), np.empty(len(found))
                counts[found["at"]], weights[found["at"]] = found["count"], found["log2"]
                counts = np.append(counts[:len(edges) - 1], ends)
                words, joints = np.split(weights, [len(edges) - 1])
                share = np.log10((counts + 0.1) / (tokens + 0.1 * (distinct + 1)))
                length = np.append(np.frombuffer(row["lengths"].as_buffer(), "<i4"), 1)
                starts = np.cumsum(sizes + 1) - sizes - 1

                def per_doc(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(values, starts)
                log2 = per_doc(np.append(words, 0)[full] + joints[joint])
                texts = row["docs"].values
                yield pa.RecordBatch.from_arrays([
                    *texts.flatten(), pa.array(sizes.astype(np.int64) + 1),
                    pa.array(per_doc((counts > 0).astype(np.int64)[full])),
                    pa.array(np.full(len(sizes), tokens, np.int64)), pa.array(per_doc(share[full])),
                    pa.array(log2 * np.log10(2)), pa.array(-log2 / per_doc(length[full]))],
                    [*(f.name for f in texts.type), *(m.split(" ")[0] for m in measures)])
    measures = ["n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double",
                "bits_per_byte double"]
    known = items.select("shard", "at", "count", "item").mapInArrow(weigh, "shard long, found binary") \
        .groupBy("shard").agg(F.collect_list("found").alias("known"))
    given = [f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema]
    return shards.drop("learned", "items").join(known, "shard") \
        .mapInArrow(score, ", ".join([*given, *measures]))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; one in ten, by a checksum of its id, is not learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out"), "text"))
