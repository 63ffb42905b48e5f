"""SentencePiece encoding by best total score, also of documents too long for one task.

A text is cut into the pieces of a SentencePiece vocabulary so that their scores
add up to the most. Long documents are split into chunks anywhere. What a chunk
does to the rest of the text is a matrix: the best score for each number of
characters that a piece reaches into the chunk, and out of it. These matrices
combine associatively (best of sums), which gives the scores at every cut; then
each chunk finds its own pieces. The pieces are those that one pass over the whole
text would give, whatever the chunk size.

Characters without a piece become byte pieces, so decoding gives back every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from stageflow.session import cut_lineage

CHUNK = 1 << 16
# Words remembered by a worker, none longer than so many characters.
CACHED_WORDS, CACHED_LENGTH = 150_000, 40
ENCODED_ROWS = 256
UNKNOWN_PENALTY = 10
NEVER = -(1 << 62)
# A word starts with its spaces; no piece may hold a space behind another character.
WORD = re.compile(r" +[^ ]*|[^ ]+")


class Pieces:
    """A vocabulary, with the search for the best pieces of a stretch of text.

    Spaces stand for the library's word mark, so a mark in the text itself is an
    ordinary character. Scores are kept as whole numbers and thus add up exactly.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.names = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        usable = {i: model.get_score(i) for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        scale = 1 if all(s == int(s) for s in usable.values()) else 1 << 10
        self.known = {self.names[i]: (round(s * scale), i) for i, s in usable.items()}
        if any(" " in name.lstrip(" ") for name in self.known):
            raise ValueError("the vocabulary has pieces that go on past the end of a word")
        self.unknown = round((min(usable.values()) - UNKNOWN_PENALTY) * scale)
        # For each character the score of the piece that ends with it, if any, and what may follow.
        self.tree: dict[str, list] = {}
        for name, (score, _) in self.known.items():
            following = self.tree
            for char in name:
                node = following.setdefault(char, [None, {}])
                following = node[1]
            node[0] = score
        self.reach = max(map(len, self.known))
        self.bytes = [n.encode() for n in self.names]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.cache: dict[str, bytes] = {}

    def search(self, text: str, entry: list[int], cut: int) -> tuple[list[int], list[int]]:
        """Best score and start of the last piece for each end, from pieces that start before ``cut``.

        ``entry`` has the scores with which earlier pieces reach the first places;
        their start is given as -1. Of equal scores the longest last piece wins.
        """
        best, back = [NEVER] * (len(text) + 1), [-1] * (len(text) + 1)
        best[:len(entry)] = entry[:len(text) + 1]
        for i in range(cut):
            score = best[i]
            if score == NEVER:
                continue
            following, end = self.tree, i
            for char in text[i:i + self.reach]:
                node = following.get(char)
                if node is None:
                    break
                end += 1
                value, following = node
                if value is not None and score + value > best[end]:
                    best[end], back[end] = score + value, i
            if text[i] not in self.known and score + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = score + self.unknown, i
        return best, back

    def trace(self, text: str, back: list[int], end: int) -> tuple[int, bytes]:
        """The place where the path to ``end`` enters the text, and its packed ids."""
        ids: list[int] = []
        while back[end] >= 0:
            part = text[back[end]:end]
            found = self.known.get(part)
            ids += [found[1]] if found else [self.byte_ids[b] for b in reversed(part.encode())]
            end = back[end]
        return end, np.array(ids[::-1], "<i4").tobytes()

    def _word(self, word: str) -> bytes:
        found = self.cache.get(word)
        if found is None:
            found = self.trace(word, self.search(word, [0], len(word))[1], len(word))[1]
            if len(word) <= CACHED_LENGTH:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                self.cache[word] = found
        return found

    def _parts(self, text: str, cut: int) -> tuple[str, list[str], str]:
        """First word, whole words, and the word that reaches the cut, with what lies behind it.

        A word that begins at the cut belongs to the next chunk.
        """
        words = WORD.findall(text[:cut])
        if len(words) < 2:
            return text, [], ""
        last = cut - len(words[-1])
        return words[0], words[1:-1], text[last:]

    def transfer(self, text: str, cut: int) -> np.ndarray:
        """Best score from each reach into the chunk ``text[:cut]`` to each reach out of it."""
        first, words, last = self._parts(text, cut)
        out = np.full((self.reach, self.reach), NEVER, np.int64)
        middle = sum(self.search(w, [0], len(w))[0][-1] for w in words)
        for k in range(min(self.reach, len(first) + 1)):
            entry = [NEVER] * k + [0]
            if not last:
                ends = self.search(first, entry, cut)[0][cut:cut + self.reach]
                out[k, :len(ends)] = ends
                continue
            reached = self.search(first, entry, len(first))[0][-1]
            if reached > NEVER:
                size = cut - len(first) - sum(map(len, words))
                ends = np.array(self.search(last, [0], size)[0][size:size + self.reach])
                out[k, :len(ends)] = np.where(ends > NEVER, ends + reached + middle, NEVER)
        return out

    def pieces(self, text: str, cut: int, entry: list[int], reach_out: int) -> tuple[int, bytes]:
        """How far a piece reaches into the chunk on the best path, and the ids that start in it."""
        first, words, last = self._parts(text, cut)
        if not last:
            return self.trace(first, self.search(first, entry, cut)[1], cut + reach_out)
        reach_in, ids = self.trace(first, self.search(first, entry, len(first))[1], len(first))
        size = cut - len(first) - sum(map(len, words))
        tail = self.trace(last, self.search(last, [0], size)[1], size + reach_out)[1]
        return reach_in, b"".join([ids, *map(self._word, words), tail])

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null and empty ones."""
        return b"".join(map(self._word, WORD.findall(" " + text))) if text else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


def compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Transfer matrices of neighbours (in stacks) as those of the two chunks together."""
    out = np.full(np.broadcast_shapes(a.shape, b.shape), NEVER, np.int64)
    for k in range(a.shape[-1]):
        np.maximum(out, np.maximum(a[..., :, k, None] + b[..., k, None, :], NEVER), out=out)
    return out


def prefixes(matrices: np.ndarray) -> np.ndarray:
    """For each matrix, that of everything up to and with it, in steps of doubled length."""
    step = 1
    while step < len(matrices):
        matrices = np.concatenate([matrices[:step], compose(matrices[:-step], matrices[step:])])
        step *= 2
    return matrices


def _ids(packed: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(p, "<i4") for p in packed]


def _encode_long(docs: DataFrame, shared, chunk: int) -> DataFrame:
    """token_ids of long texts (row, text) by chunks."""
    reach = shared.value.reach
    padded = F.concat(F.lit(" "), F.col("text"))
    cuts = F.sequence(F.lit(0), F.floor(F.length("text") / chunk).cast("int"))
    chunks = cut_lineage(docs.select("row", F.posexplode(F.transform(cuts, lambda i: F.substring(
        padded, i * chunk + 1, F.lit(chunk + reach - 1)))).alias("at", "piece"))
        .repartition("row", "at"), "text-chunks")

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "at": batch["at"], "matrix": [
                shared.value.transfer(t, min(len(t), chunk)).tobytes() for t in batch["piece"]]})

    def entries(group: pd.DataFrame) -> pd.DataFrame:
        # A string holds 2 GB at most, which bounds the matrices of a document to some 70 MB.
        group = group.sort_values("at")
        stack = np.stack([np.frombuffer(m, np.int64).reshape(reach, reach) for m in group["matrix"]])
        start = np.array([0] + [NEVER] * (reach - 1))
        rows = np.concatenate([start[None], prefixes(stack)[:-1, 0]])
        return pd.DataFrame({"row": group["row"], "at": group["at"], "entry": list(rows)})

    def turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each reach out of a chunk, the reach into it on the best path."""
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "at": batch["at"], "entry": batch["entry"], "turn": [
                [shared.value.pieces(t, min(len(t), chunk), list(e), k)[0] if min(len(t), chunk) + k <= len(t)
                 else 0 for k in range(reach)] for t, e in zip(batch["piece"], batch["entry"])]})

    def exits(group: pd.DataFrame) -> pd.DataFrame:
        group, out, reached = group.sort_values("at", ascending=False), [], 0
        for turn in group["turn"]:
            out.append(reached)
            reached = int(turn[reached])
        return pd.DataFrame({"row": group["row"], "at": group["at"], "entry": group["entry"], "leaves": out})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "at": batch["at"], "ids": _ids([
                shared.value.pieces(t, min(len(t), chunk), list(e), k)[1]
                for t, e, k in zip(batch["piece"], batch["entry"], batch["leaves"])])})

    key = "row long, at int"
    entered = chunks.mapInPandas(transfers, f"{key}, matrix binary").groupBy("row") \
        .applyInPandas(entries, f"{key}, entry array<long>")
    left = chunks.join(entered, ["row", "at"]).mapInPandas(turns, f"{key}, entry array<long>, turn array<int>") \
        .groupBy("row").applyInPandas(exits, f"{key}, entry array<long>, leaves int")
    return chunks.join(left, ["row", "at"]).mapInPandas(encode, f"{key}, ids array<int>").groupBy("row").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("at", "ids")))["ids"]).alias("token_ids"))


def encode_documents(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK,
                     verify: bool = False) -> DataFrame:
    """The rows of ``docs`` with token_ids and n_tokens, which replace columns of these names.

    Texts of ``chunk`` characters or more are encoded in chunks. Null and empty texts
    have no tokens. ``model_file`` defaults to the vocabulary in ``TOKENIZER_DIR``. With
    ``verify``, decodes_to_text tells whether the ids give the text again.
    """
    pieces = Pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ENCODED_ROWS):
                batch = whole.slice(first, ENCODED_ROWS)
                texts = batch.column("text").to_pylist()
                packed = [shared.value.encode(t) for t in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                added = {"token_ids": pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))}
                if verify:
                    added["decodes_to_text"] = pa.array(
                        [shared.value.decode(ids) == (t or "") for ids, t in zip(_ids(packed), texts)])
                yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    docs = docs.drop("token_ids", "n_tokens", *["decodes_to_text"] * verify)
    out = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())),
                      *[StructField("decodes_to_text", BooleanType())] * verify])
    is_long = F.coalesce(F.length("text") >= chunk, F.lit(False))
    long = cut_lineage(docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.struct(
        *docs.columns).alias("doc")), "long-texts")
    encoded = long.join(_encode_long(long.select("row", "doc.text"), shared, chunk), "row").select(
        "doc.*", "token_ids")
    if verify:
        encoded = encoded.withColumn("decodes_to_text", decoded(
            F.col("token_ids"), pieces, docs.sparkSession) == F.col("text"))
    return docs.where(~is_long).mapInArrow(encode, out).unionByName(encoded) \
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decoded(token_ids: Column, pieces: Pieces, spark: SparkSession) -> Column:
    """The text of a column of token ids."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)
    return decode(token_ids)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, verify=True).select("doc_id", "n_tokens", "token_ids", "decodes_to_text")
