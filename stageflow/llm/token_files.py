"""Token ids of a corpus in Parquet files that can be read in part.

Rows lie in ascending doc_id order over files, row groups and pages. Ids are
dictionary-encoded lists, positions delta-encoded columns of their own, so a
reader can fetch positions without ids, or one document's ids by the page index.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stageflow.session import scratch_path

END_ID = 2
REMEMBERED_CHARS = 2_000_000
SLICE_BYTES = 2 << 20
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
CUT = "\0"
SPACE = "\u0120"  # how byte-level vocabularies write a space
# Classes of characters in RE2 patterns; of the letters, those that are letters in every Unicode version.
BLANK = r"\t-\r\x{85}\pZ"
LETTER = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{17F}"
MARK = r"!-@\[-`{-~"
SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"


class Encoder:
    """Encodes texts in pieces, each distinct piece once, and remembers them for later texts.

    The byte-level pattern always ends a token between a character that is not
    blank and one that is, and between a letter and ASCII punctuation, so texts
    are cut there. Texts with added tokens or the cutting mark go whole, and so
    does every text of a tokenizer with other rules.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.unsafe = [CUT, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        vocab, rule = self.tokenizer.get_vocab(), self.tokenizer.pre_tokenizer
        self.divisible = (isinstance(rule, ByteLevel) and rule.use_regex and not rule.add_prefix_space
                          and self.tokenizer.normalizer is None and SPACE in vocab)
        self.opens = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocab.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        # Few at a time, because the tokenizer's own results are many times larger than the ids.
        return [np.array(e.ids, "<u4").tobytes() for i in range(0, len(texts), 50)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + 50], add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of new pieces.

        Those with one space, in front, are encoded many at a time: only the first
        token of each begins with a space, which shows where its ids start.
        """
        spaced = pc.match_substring_regex(pa.array(pieces, pa.string()), f"^ [^{BLANK}]+$").to_pylist()
        words = list(compress(pieces, spaced))
        packed = b"".join(self._encode(["".join(words[i:i + 50]) for i in range(0, len(words), 50)]))
        starts = (4 * np.flatnonzero(self.opens[np.frombuffer(packed, "<u4")])).tolist()
        ids = [packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)])]
        others = [p for p, s in zip(pieces, spaced) if not s]
        self.known |= dict(zip(words + others, ids + self._encode(others), strict=True))

    def _encode_pieces(self, texts: pa.Array) -> pa.ListArray:
        for blank in " \n":
            texts = pc.replace_substring(texts, blank, CUT + blank)
        texts = pc.replace_substring_regex(texts, f"([{BLANK}]){CUT}", r"\1")
        texts = pc.replace_substring_regex(texts, f"([{LETTER}])([{MARK}])", rf"\1{CUT}\2")
        pieces = pc.split_pattern(texts, CUT)
        coded = pieces.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [p for p in distinct if p not in self.known]
        self.known |= {p: self.older[p] for p in missing if p in self.older}
        self._learn([p for p in missing if p not in self.older])
        self.held += sum(map(len, missing))
        ids = _lists([self.known[p] for p in distinct]).take(coded.indices)
        if self.held > REMEMBERED_CHARS:
            self.older, self.known, self.held = self.known, {}, 0
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none may be null."""
        whole = np.full(len(texts), not self.divisible)
        for mark in self.unsafe:
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_pieces(texts)
        parts = [self._encode_pieces(texts.filter(pa.array(~whole))),
                 _lists(self._encode(texts.filter(pa.array(whole)).to_pylist()))]
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.argsort(whole, kind="stable"))))


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as one list each."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which later tasks use again with all it remembers."""
    return Encoder(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, out_dir: str, end_id: int = END_ID) -> None:
    """Encodes the whole texts of ``docs`` and writes their ids in doc_id order.

    ``end_id`` closes each document; null texts hold nothing else. Rows with a null
    doc_id come first, those that repeat one follow each other in text order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, at = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for whole in batches:
            rows = max(1, whole.num_rows * SLICE_BYTES // max(1, whole.nbytes))
            for first in range(0, whole.num_rows, rows):
                batch = whole.slice(first, rows)
                ids = encoder.encode(pc.fill_null(batch.column("text"), ""))
                offsets = ids.offsets.to_numpy()
                closed = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                ends = offsets + np.arange(len(offsets), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)),
                     pa.array(at + ends[:-1].astype(np.int64)), pa.array(np.diff(ends).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(closed))],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                at += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = ordered.mapInArrow(encode, SCHEMA).write \
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES) \
        .option("parquet.writer.version", "PARQUET_2_0")
    for column in ("doc_id", "start_in_part", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(out_dir)


def read_positions(spark: SparkSession, token_dir: str) -> DataFrame:
    """All columns of the token files and ``start``, the ids before each document.

    Select from the result: files are read only for the columns asked for. One
    total per file is summed up to place the files behind each other.
    """
    rows = spark.read.schema(SCHEMA).parquet(token_dir)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("start_in_part"))


def read_tokens(spark: SparkSession, token_dir: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents; row groups and pages without them are skipped."""
    return spark.read.schema(SCHEMA).parquet(token_dir).where(F.col("doc_id").isin(doc_ids)) \
        .select("doc_id", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets).astype(np.int64)),
             pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files, then lists each one's place, length and checksum."""
    out = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), out)
    return read_positions(spark, out).select("doc_id", "start", "tokens").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
