"""File-level facts of the landing folder: sizes, checksums, discovery, exclusions.

A file's bytes are the UTF-8 encoding of its lines in ``line_no`` order, each
followed by LF; a listed file without lines has zero bytes.

Checksums. MD5 must see a file's bytes in order, so a file's lines meet in one
task. Spark sorts them there, on disk where memory runs short, and they stream
through the digest: a task holds one Arrow batch of lines, however large the file.
"""

from __future__ import annotations

import fnmatch
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.functions.fields import field_count
from stageflow.session import broadcast_if_small, cut_lineage
from stageflow.sources.text import list_files

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def line_bytes(value: Column) -> Column:
    """Bytes a line takes in its file: its UTF-8 length plus the LF."""
    return F.octet_length(value) + 1


def file_sizes(lines: DataFrame, expected_width: Column | None = None) -> DataFrame:
    """``(file_path, n_lines, n_bytes, min_line_no, max_line_no)`` per file with lines.

    With ``expected_width`` (an expression per line, null when unknown) it also
    gives ``first_bad_line`` and ``first_bad_width``: the smallest line number
    whose field count differs, and that count. One partial (map-side)
    aggregation, so a hot file costs no more than any other.
    """
    if expected_width is None:
        return lines.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(line_bytes(F.col("value"))).alias("n_bytes"),
            F.min("line_no").alias("min_line_no"), F.max("line_no").alias("max_line_no"))
    lines = lines.select("file_path", "line_no", "value", expected_width.alias("expected"),
                         field_count(F.col("value")).alias("n"))
    # By wrong width first: the smallest struct over all lines would need them sorted.
    widths = lines.groupBy("file_path", F.when(F.col("n") != F.col("expected"), F.col("n")).alias("width")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_bytes(F.col("value"))).alias("n_bytes"),
        F.min("line_no").alias("min_line_no"), F.max("line_no").alias("max_line_no"),
        F.count_if(F.col("line_no").isNull()).alias("unnumbered"))
    # A line without a number comes before all others.
    bad = F.when(F.col("width").isNotNull(), F.struct(
        F.when(F.col("unnumbered") == 0, F.col("min_line_no")).alias("line"), "width"))
    out = widths.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_bytes").alias("n_bytes"),
        F.min("min_line_no").alias("min_line_no"), F.max("max_line_no").alias("max_line_no"),
        F.min(bad).alias("first_bad"))
    return out.withColumns({"first_bad_line": F.col("first_bad.line"),
                            "first_bad_width": F.col("first_bad.width")}).drop("first_bad")


def file_digests(lines: DataFrame) -> DataFrame:
    """``(file_path, md5)`` of every file with lines, whatever its size."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, running = None, None
        for batch in batches:
            done, start = [], 0
            runs = pc.run_end_encode(batch.column("file_path"))
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                values = batch.column("value").slice(start, end - start)
                start = end
                if name is None:
                    continue
                if name != path:
                    if path is not None:
                        done.append((path, running.hexdigest()))
                    path, running = name, hashlib.md5()
                joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), "\n")
                running.update(joined[0].as_buffer())
                running.update(b"\n")
            yield _digest_rows(done)
        if path is not None:
            yield _digest_rows([(path, running.hexdigest())])

    return (lines.select("file_path", "line_no", "value").where("value IS NOT NULL")
            .repartition("file_path").sortWithinPartitions("file_path", "line_no", "value")
            .select("file_path", "value").mapInArrow(digest, "file_path string, md5 string"))


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)],
                                      ["file_path", "md5"])


def file_checksums(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_path, length, md5)`` for every row of ``files``, whatever its size.

    A zero-byte file has length 0 and the MD5 of nothing.
    """
    return (files.select("file_path")
            .join(file_sizes(lines).select("file_path", "n_bytes"), "file_path", "left")
            .join(file_digests(lines), "file_path", "left")
            .select("file_path",
                    F.coalesce(F.col("n_bytes"), F.lit(0)).cast("bigint").alias("length"),
                    F.coalesce(F.col("md5"), F.lit(EMPTY_MD5)).alias("md5")))


def hot_file_checksum(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact checksum of the landing file with the most lines."""
    sizes = file_sizes(lines.join(files.select("file_path"), "file_path", "left_semi"))
    top = sizes.orderBy(F.desc("n_lines"), F.asc("file_path")).limit(1)
    top = cut_lineage(top)
    digest = file_digests(lines.join(F.broadcast(top.select("file_path")), "file_path",
                                     "left_semi"))
    return top.join(digest, "file_path").select(
        "file_path", "n_lines", F.col("n_bytes").cast("bigint").alias("length"), "md5")


def glob_regex(glob: str) -> str:
    """A Java regex matching a whole base name against a shell-style glob."""
    out = []
    for c in glob:
        out.append(".*" if c == "*" else "." if c == "?" else re.escape(c))
    return "(?s)^" + "".join(out) + r"\z"


def _named_like(glob: str, exclude_suffix: str | None) -> Column:
    base = names.base_name(F.col("file_path"))
    cond = base.rlike(glob_regex(glob))
    return cond & ~base.endswith(exclude_suffix) if exclude_suffix else cond


def discover_in_folder(spark: SparkSession, root: str, glob: str = "*.EXT",
                       exclude_suffix: str | None = None) -> DataFrame:
    """:func:`discover_files` for a real folder: lengths come from its listing, no file is read."""
    return list_files(spark, root).where(_named_like(glob, exclude_suffix)).select("file_path", "length")


def discover_files(files: DataFrame, lines: DataFrame, root: str = "/landing/",
                   glob: str = "*.EXT", exclude_suffix: str | None = None) -> DataFrame:
    """Non-empty files under ``root`` (any depth) whose base name matches ``glob``.

    Returns ``(file_path, length)``. Names are filtered before any line is read.
    """
    fnmatch.translate(glob)  # rejects malformed globs early
    cond = F.col("file_path").startswith(root) & _named_like(glob, exclude_suffix)
    # Materialised so the name filter is not copied onto every line by the join.
    chosen = cut_lineage(files.filter(cond).select("file_path"), "discovered")
    sizes = lines.join(broadcast_if_small(chosen), "file_path", "left_semi").groupBy(
        "file_path").agg(
        F.sum(line_bytes(F.col("value"))).cast("bigint").alias("length"))
    return chosen.join(sizes, "file_path")


def with_name_parts(files: DataFrame) -> DataFrame:
    """Adds ``base_name, name_table, valid_name, data_date, extract_ts`` to a file table."""
    base = names.base_name(F.col("file_path"))
    return files.withColumns({
        "base_name": base,
        "name_table": names.name_table(base),
        "valid_name": names.valid_name(base),
        "data_date": names.data_date(base),
        "extract_ts": names.extract_ts(base),
    })


def landing_candidates(files: DataFrame, lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Files a staging load considers: '.EXT', non-empty, name table listed.

    ``listed`` holds ``table_name, col_count``. Returns the file rows with their
    name parts and ``col_count``. Emptiness needs only the ``file_path`` column of
    the lines, so the scan reads nothing else.
    """
    present = lines.select("file_path").distinct()
    f = with_name_parts(files).filter(names.is_ext(F.col("base_name")))
    f = f.join(present, "file_path", "left_semi")
    tables = broadcast_if_small(listed.select(F.col("table_name").alias("listed_name"),
                                              "col_count"))
    return f.join(tables, f["name_table"] == tables["listed_name"]).drop("listed_name")


def landing_exceptions(files: DataFrame, lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Every file a staging load will not consider, with the first reason."""
    present = lines.select("file_path").distinct().withColumn("has_bytes", F.lit(True))
    f = with_name_parts(files).join(present, "file_path", "left")
    tables = broadcast_if_small(listed.select(F.col("table_name").alias("listed_name"))
                                .distinct())
    f = f.join(tables, f["name_table"] == tables["listed_name"], "left")
    reason = (F.when(~names.is_ext(F.col("base_name")), F.lit("not_ext"))
              .when(F.col("has_bytes").isNull(), F.lit("empty"))
              .when(F.col("name_table").isNull(), F.lit("no_table"))
              .when(F.col("listed_name").isNull(), F.lit("unlisted")))
    return f.select("file_path", reason.alias("reason")).filter(F.col("reason").isNotNull())
