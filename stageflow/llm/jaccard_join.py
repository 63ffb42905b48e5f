"""Exact similarity join of documents on word shingles, down to connected groups.

Small and large sets are treated differently. Two small sets that are similar
enough share a subset of a fixed, known size, so all such subsets are listed as
keys. A large set enters the inverted lists of its rarest shingles, so many that
two similar sets must meet in one. The size where one way takes over from the
other is chosen by what each would cost.

Members of a list are first compared with a few pivots, which joins a group of near
copies without comparing all its pairs. Only lists whose members still belong to
different groups are then compared pair by pair, so no link is lost. Two bounds keep
those pairs few: where in both sets the shared shingle stands, and how many marks of
the sets differ. A mark is the parity of the shingles in one of 256 buckets, so sets
differ in at least as many shingles as in marks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.session import cut_lineage

SHINGLE = 5
# Least similarity, as the fraction SHARE / WHOLE.
SHARE, WHOLE = 80, 100
LARGEST_SMALL_SET = 12
ORDER_SAMPLE = 16
MOST_COMMON = 1_000_000
PIVOT_ROUNDS = 3
PIVOTS = 8
SAMPLED_HOT, DEALT = 500, 64
MARKS = 256
BYTE_CODES, PLACE_CODES = (np.random.default_rng(n).integers(1, 1 << 62, n, dtype=np.uint64) * 2 + 1
                           for n in (1 << 8, 1 << 16))
MIX = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64) * 2 + 1


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: random numbers for its bytes times some for their places."""
    raw = np.frombuffer(text.lower(), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    place = np.arange(first, len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = BYTE_CODES[raw[first:]] * PLACE_CODES[place & 0xFFFF]
    if place.max() > 0xFFFF:
        values *= (2 * (place >> 16) + 1).astype(np.uint64)
    values[blank[first:]] = 0
    return _mixed(np.add.reduceat(values, starts - first))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; one for the whole of a shorter text.

    On bytes, lower() changes A-Z alone.
    """
    codes = word_codes(text)
    if not len(codes):
        return codes
    width = min(SHINGLE, len(codes))
    n = len(codes) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * MIX[i] + codes[i:i + n]
        total ^= total >> np.uint64(29)
    total = np.sort(_mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def least_overlap(a: int, b: int) -> int:
    """Shared shingles that sets of these sizes need to be similar enough."""
    return -(-SHARE * (a + b) // (SHARE + WHOLE))


def listed(n: int) -> int:
    """Rarest shingles under which a set of ``n`` is listed; similar sets share one of them."""
    return n - -(-SHARE * n // WHOLE) + 1


def set_marks(s: np.ndarray) -> np.ndarray:
    """The parity of a set's shingles in each of ``MARKS`` buckets, as 64-bit numbers."""
    odd = np.bincount((s % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@dataclass
class Keys:
    """How sets turn into the keys under which similar sets meet.

    ``common`` holds frequent shingles in ascending order, ``met`` how often each was
    counted. A set's order goes from its rarest shingle to its most frequent.
    """

    boundary: int
    common: np.ndarray
    met: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def frequency(self, s: np.ndarray) -> np.ndarray:
        """How often each shingle was counted; 0 for rare ones."""
        if not len(self.common):
            return np.zeros(len(s), np.int64)
        at = np.minimum(np.searchsorted(self.common, s), len(self.common) - 1)
        return np.where(self.common[at] == s, self.met[at], 0)

    def placed(self, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of a set, and the place of each in the set's order.

        Small sets have subset keys, at place 0. Sets that a large one may match also
        have their rarest shingles.
        """
        n, out, places = len(s), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        if 0 < n <= self.boundary:
            for other in range(-(-SHARE * n // WHOLE), min(self.boundary, WHOLE * n // SHARE) + 1):
                size = least_overlap(n, other)
                if size <= min(n, other):
                    picks = np.array(list(combinations(range(n), size)))
                    total = np.full(len(picks), min(n, other) * 64 + max(n, other), np.uint64)
                    for i in range(size):
                        total = _mixed(total * MIX[i] + s[picks[:, i]])
                    out.append(total)
                    places.append(np.zeros(len(total), np.int64))
        if n > self.boundary or WHOLE * n >= SHARE * (self.boundary + 1):
            out.append(s[np.argsort(self.frequency(s), kind="stable")][:listed(n)])
            places.append(np.arange(len(out[-1])))
        found, first = np.unique(np.concatenate(out), return_index=True)
        return found, np.concatenate(places)[first]

    def of(self, s: np.ndarray) -> np.ndarray:
        """The keys of a set."""
        return self.placed(s)[0]


def _subset_keys(n: int, boundary: int) -> int:
    return sum(math.comb(n, size) for b in range(1, boundary + 1)
               if (size := least_overlap(n, b)) <= min(n, b))


def plan_keys(docs: DataFrame) -> Keys:
    """Chooses the boundary, and the shingles to put last in every set's order.

    Both only steer the work, never the result, so they come from one document in
    ``ORDER_SAMPLE``. Shingles of more than one sampled document are ordered by their
    number of documents. Where these would be more than ``MOST_COMMON``, the least
    number is doubled until they fit. A small set costs its subset keys, a large one its list entries times the
    documents it meets in each.
    """
    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles((t or "").encode()) for t in batch["text"]]
            sizes = [len(s) for s in sets]
            yield pd.DataFrame({"n": np.repeat(sizes, sizes),
                                "s": np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)})
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_SAMPLE)) == 0).select("text")
    counted = cut_lineage(sample.distinct().mapInPandas(sampled, "n int, s long").groupBy("s").agg(
        F.count("*").alias("docs"), F.min("n").alias("n")).where(
            f"docs > 1 OR n <= {LARGEST_SMALL_SET}"), "shingle-counts")
    steps = [1 << i for i in range(40)]
    found = counted.agg(*[F.count_if(F.col("docs") > n) for n in steps]).first()
    least = next(n for n, keys in zip(steps, found) if keys <= MOST_COMMON)
    common = counted.where(F.col("docs") > least).select("s", "docs").toPandas()
    values = common["s"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    sizes = {r["n"]: (r["sets"] / r["n"], r["met"]) for r in counted.where(
        f"n <= {LARGEST_SMALL_SET}").groupBy("n").agg(
            F.sum("docs").alias("sets"), F.avg("docs").alias("met")).collect()}

    def cost(boundary: int) -> float:
        return sum(sets * (_subset_keys(n, boundary) if n <= boundary else
                           listed(n) * met * ORDER_SAMPLE)
                   for n, (sets, met) in sizes.items())
    return Keys(min(range(LARGEST_SMALL_SET + 1), key=cost), values[order],
                common["docs"].to_numpy(np.int64)[order])


def _describe(docs: DataFrame, keys: Keys) -> DataFrame:
    """Per row: node (hash of its set), n_shingles, keys with place and heat, marks, packed text."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.iloc[first:first + 1000]
                texts = [(t or "").encode() for t in batch["text"]]
                sets = [shingles(t) for t in texts]
                keys = [shared.value.placed(s) for s in sets]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "node": [int(_mixed(s * MIX[7]).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "n_shingles": [len(s) for s in sets],
                    "keys": [k.view(np.int64) for k, _ in keys],
                    "places": [places for _, places in keys],
                    "hot": [k[shared.value.frequency(k) > SAMPLED_HOT].view(np.int64) for k, _ in keys],
                    "marks": [set_marks(s) for s in sets],
                    "packed": [zlib.compress(t, 1) for t in texts]})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        describe, "doc_id long, node long, n_shingles long, keys array<long>, places array<int>, "
        "hot array<long>, marks array<long>, packed binary")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar enough, by their whole texts."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, kept = None, None

        def unpack(data: bytes) -> np.ndarray:
            return shingles(zlib.decompress(data))
        for batch in batches:
            good = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, kept = b, unpack(text_b)
                one = unpack(text_a)
                both = len(np.intersect1d(one, kept, assume_unique=True))
                good.append(WHOLE * both >= SHARE * (len(one) + len(kept) - both))
            yield batch.loc[good, ["a", "b"]]

    def side(name: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                            F.col("packed").alias(f"text_{name}"))
    fits = f"{WHOLE} * least(n_a, n_b) >= {SHARE} * greatest(n_a, n_b)"
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(fits) \
        .select("a", "b", "text_a", "text_b").mapInPandas(similar, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """Connected groups of links (a, b): every node but the smallest of its group, with that one.

    Each round hangs a node's neighbours on the smallest of them, first those above
    the node, then those below; paths shorten until only stars are left.
    """
    edges, known = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("m"))
        above = both.where("low > node").join(lowest, "node").select(
            F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        lowest = above.groupBy("node").agg(F.min("low").alias("m"))
        below = above.join(lowest, "node").where("low != m").select(
            F.col("low").alias("node"), F.col("m").alias("low"))
        edges = cut_lineage(below.unionByName(lowest.withColumnRenamed("m", "low")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == known:
            return edges
        known = state


def _may_link(a: str, b: str) -> str:
    """Condition that sizes (n), marks and groups of two sets let them link and join groups."""
    differ = " + ".join(f"bit_count({a}.marks[{i}] ^ {b}.marks[{i}])" for i in range(MARKS // 64))
    return (f"{a}.group != {b}.group AND {WHOLE} * least({a}.n, {b}.n) >= {SHARE} * greatest({a}.n, {b}.n) "
            f"AND {differ} <= {a}.n + {b}.n - 2 * {_overlap(a, b)}")


def _overlap(a: str, b: str) -> str:
    return f"ceil({SHARE} * ({a}.n + {b}.n) / {SHARE + WHOLE})"


def _open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of lists that hold several groups, each with its group."""
    named = lists.join(groups, "node", "left").withColumn("group", F.coalesce("low", "node")).drop("low")
    several = named.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last")) \
        .where("first != last").select("key")
    return named.join(several, "key", "left_semi")


def _pivot_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """For each node (a) the pivot (b) of another group, in one of its lists, whose marks differ least.

    A list's members are dealt into ``PIVOTS`` parts, anew in each turn. The pivot of a part is
    the set with the fewest rarer shingles than the list's own: in a group of near copies, the
    one that was changed least.
    """
    member = F.struct("node", "n", "group", "marks")
    dealt = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(PIVOTS))
    pivots = entries.groupBy("key").agg(F.array_compact(F.array(*[
        F.min(F.when(dealt == i, F.struct("place", member.alias("member"))))["member"]
        for i in range(PIVOTS)])).alias("pivots")).select("key", F.explode("pivots").alias("p")).select("key", "p.*")
    differ = sum(F.bit_count(F.col("e.marks")[i].bitwiseXOR(F.col("p.marks")[i])) for i in range(MARKS // 64))
    return entries.alias("e").join(pivots.alias("p"), F.expr(f"e.key = p.key AND {_may_link('e', 'p')}")) \
        .groupBy(F.col("e.node").alias("a")).agg(F.min(F.struct(differ, "p.node"))["node"].alias("b"))


def _best_pivots(entries: DataFrame) -> DataFrame:
    """For each node the pivot (column pivot) that it shares most lists with."""
    return entries.groupBy("node", "pivot").count().groupBy("node").agg(
        F.max(F.struct("count", "pivot"))["pivot"].alias("b")).withColumnRenamed("node", "a")


def _remaining_pairs(entries: DataFrame) -> DataFrame:
    """Pairs from different groups that may still be similar.

    Of two similar sets' shared shingles, the rarest stands in both so far to the front
    that the rest can hold the others.
    """
    reach = " AND ".join(f"{s}.place <= {s}.n - {_overlap('a', 'b')}" for s in "ab")
    return entries.alias("a").join(entries.alias("b"), F.expr(
        f"a.key = b.key AND a.node < b.node AND {reach} AND {_may_link('a', 'b')}")).select(
            F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their shingle sets is 0.8 or
    more. component_id is the smallest doc_id reachable by links. Blank and null
    texts have no shingles and link with nothing; a null doc_id takes part like
    others, and is reported as component only where no other id is in reach.
    Documents of equal sets are one node, told apart by a 64-bit hash.
    """
    keys = plan_keys(docs)
    sets = cut_lineage(_describe(docs, keys), "shingle-sets")
    # Hot keys are dealt over several tasks; their entries are kept unseen.
    part = F.when(F.array_contains("hot", F.col("key")), F.pmod("node", F.lit(DEALT)) + 1).otherwise(0)
    entries = sets.select("node", F.col("n_shingles").cast("int").alias("n"), "hot",
                          F.explode(F.arrays_zip(F.col("keys").alias("key"), F.col("places").alias("place"))).alias("k")) \
        .select("node", "n", "hot", "k.*").withColumn("part", part).drop("hot")
    list_part = Window.partitionBy("key", "part")
    lists = cut_lineage(
        entries.withColumn("pivot", F.min("node").over(list_part))
        .withColumn("last", F.max("node").over(list_part))
        .where("pivot != last OR part > 0").select("key", "node", "n", "place", "pivot").distinct(), "lists")
    texts = cut_lineage(
        sets.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("packed").alias("packed"),
                                 F.first("marks").alias("marks"))
        .join(lists.select("node").distinct(), "node", "left_semi"), "candidate-texts")

    links = cut_lineage(_links(_best_pivots(lists.where("node != pivot")), texts), "links")
    groups = connect(links)
    lists = cut_lineage(_open_lists(lists.drop("pivot"), groups).drop("group")
                        .join(texts.select("node", "marks"), "node"), "open-lists")
    for turn in range(1, PIVOT_ROUNDS):
        found = _links(_pivot_pairs(_open_lists(lists, groups), turn), texts)
        links = links.unionByName(cut_lineage(found, "links"))
        groups = connect(links)
    groups = connect(links.unionByName(_links(_remaining_pairs(_open_lists(lists, groups)), texts)))

    named = sets.select("doc_id", "node", "n_shingles").join(groups, "node", "left") \
        .withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("low", "node")))
    named = cut_lineage(named.select("doc_id", "n_shingles", "group"), "groups")
    first = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return named.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without near copies: of each group of linked ones, the smallest doc_id stays.

    Blank texts and rows without an id stay; rows that repeat an id stay or go together,
    exact repetitions once.
    """
    copies = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).distinct()


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
