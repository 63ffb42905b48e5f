"""Sparse document-term matrix of a corpus, in CSR shards under one dictionary.

A shard holds some neighbouring documents. It first numbers its own words, so
that only its distinct words, not its tokens, are exchanged to find their number
in the dictionary of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.session import scratch_path

SHARD_BYTES = 32 << 20
BUCKETS = 1 << 16


class Numbers(dict):
    """Numbers its keys 0, 1, 2, ... as they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


def slices(batches: Iterator[pa.RecordBatch], most: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most`` bytes of text, or of one longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def one_row(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """A single row: Arrow arrays become lists, numbers packed bytes."""
    return pa.RecordBatch.from_arrays(
        [pa.array([a.tobytes()], pa.binary()) if isinstance(a, np.ndarray) else
         pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in columns.values()],
        list(columns))


def planes(numbers: np.ndarray) -> np.ndarray:
    """32-bit numbers with their high bytes together, which compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)


def from_planes(packed: bytes | pa.Buffer) -> np.ndarray:
    """The numbers packed by ``planes``."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def write_shards(shards: DataFrame, name: str) -> DataFrame:
    """Shards written to the shared folder, each with a number (``shard``)."""
    path = scratch_path(shards.sparkSession, name)
    shards.withColumn("shard", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(path)
    return shards.sparkSession.read.parquet(path)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        # Counted document by document, so that memory follows the cells, not the tokens.
        numbers, terms, counts = Numbers(), [], []
        for text in batch.column("text").cast(pa.binary()):
            words = (text.as_py() or b"").split()
            term, count = np.unique(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)),
                                    return_counts=True)
            terms.append(term)
            counts.append(count.astype("<i4"))
        starts = np.cumsum([0, *map(len, terms)])
        docs = batch.drop_columns(["text"])
        yield one_row({
            "docs": pa.StructArray.from_arrays(docs.columns, docs.schema.names),
            "starts": starts.astype("<i4"), "local": planes(np.concatenate(terms)),
            "counts": np.concatenate(counts), "words": pa.array(list(numbers), pa.binary())})


def _renumber(shard: pa.Table, words: pa.Table) -> pa.Table:
    """Replaces a shard's own word numbers by those of the dictionary."""
    known = np.empty(words.num_rows, "<i8")
    known[words.column("at").to_numpy()] = words.column("term").to_numpy()
    terms = known[from_planes(shard.column("local")[0].as_buffer())]
    return shard.select(["docs", "starts", "counts"]).add_column(
        2, "terms", pa.array([terms.tobytes()], pa.binary()))


def numbered(words: DataFrame) -> DataFrame:
    """Adds ``term``, a number for each distinct ``word``, whatever the partitions.

    Words are dealt to buckets and ranked there, so numbers have few gaps and one
    shuffle finds them.
    """
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word"))
    return words.withColumn("bucket", bucket).withColumn(
        "term", (rank.cast("long") - 1) * BUCKETS + F.col("bucket")).drop("bucket")


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix of word counts, and the dictionary (word binary, term) that names its columns.

    Words are runs of characters other than space and U+0009 to U+000D, told
    apart by case. A row of the matrix is a shard: ``docs`` has the other columns of
    its documents; ``starts`` (32-bit), ``terms`` (64-bit) and ``counts`` (32-bit) are packed
    little-endian numbers. Document i has the terms and counts from place starts[i] up
    to starts[i + 1]. Null and empty texts have no terms.
    """
    fields = f"docs array<{docs.drop('text').schema.simpleString()}>, starts binary"
    shards = write_shards(docs.select(*docs.drop("text").columns, "text").mapInArrow(
        _count, f"{fields}, local binary, counts binary, words array<binary>"), "local-shards")
    words = numbered(shards.select("shard", F.posexplode("words").alias("at", "word")))
    path = scratch_path(docs.sparkSession, "term-matrix")
    shards.drop("words").groupBy("shard").cogroup(words.select("shard", "at", "term").groupBy("shard")) \
        .applyInArrow(_renumber, f"{fields}, terms binary, counts binary") \
        .write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path), words.select("word", "term").distinct()


def row_totals(matrix: DataFrame) -> DataFrame:
    """Per document its columns, n_terms (terms with a count) and n_words (sum of the counts)."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts, counts in zip(*(batch.column(c) for c in ("docs", "starts", "counts"))):
                starts = np.frombuffer(starts.as_py(), "<i4")
                before = np.concatenate([[0], np.cumsum(np.frombuffer(counts.as_py(), "<i4"), dtype=np.int64)])
                rows = docs.values
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array(np.diff(starts).astype(np.int64)), pa.array(np.diff(before[starts]))],
                    [*(f.name for f in rows.type), "n_terms", "n_words"])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in matrix.schema["docs"].dataType.elementType]
    return matrix.select("docs", "starts", "counts").mapInArrow(
        total, ", ".join([*fields, "n_terms long", "n_words long"]))
