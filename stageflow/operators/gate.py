"""The gate in front of a staging load: widths, checksums, seen content, verdicts.

A candidate is a landing file whose base name ends in '.EXT', that has bytes,
and whose name table is in the load list. The gate gives each candidate

* its MD5 and record count,
* the first record whose field count differs from the listed width,
* a verdict: ``duplicate`` (content loaded in an earlier run), ``rejected``
  (bad name or width), ``duplicate`` (same content as an earlier candidate of
  this run) or ``fresh``.

Candidates are chosen once per file from the file table; that small table is
materialised and broadcast (size permitting) to the lines, so no line is
parsed. Per-file facts then come from one partial aggregation over the
candidate lines, and checksums from :mod:`stageflow.operators.files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.functions.fields import field_count, token_count
from stageflow.operators import files as fo
from stageflow.operators.records import table_of, with_table
from stageflow.session import broadcast_if_small, cut_lineage
from stageflow.sources.tables import lookup


def listed_width(path: Column, widths: dict[str, int | None]) -> Column:
    """Listed width of a file's name table; null when unlisted or without a table."""
    return lookup(widths, table_of(path))


def field_count_check(lines: DataFrame, widths: dict[str, int | None]) -> DataFrame:
    n = field_count(F.col("value"))
    w = lookup(widths, F.col("table_name"))
    return with_table(lines, how="left").select("file_path", "line_no", n.alias("n_fields"),
                                                (n == w).alias("width_ok"))


def token_count_check(lines: DataFrame, widths: dict[str, int | None],
                      separators: str = "\t") -> DataFrame:
    n = token_count(F.col("value"), separators)
    w = lookup(widths, F.col("table_name"))
    return with_table(lines, how="left").select("file_path", "line_no", n.alias("n_tokens"),
                                                (n == w).alias("token_ok"))


def listed_lines(lines: DataFrame, widths: dict[str, int | None]) -> DataFrame:
    """Lines of files whose name table is in the load list, with ``table_name``."""
    return with_table(lines, list(widths))


def validate_file_widths(lines: DataFrame, widths: dict[str, int | None]) -> DataFrame:
    """Per listed file: record count, ok, first wrong-width record and its width."""
    facts = fo.file_sizes(listed_lines(lines, widths), lookup(widths, F.col("table_name")))
    return facts.select("file_path", F.col("n_lines").alias("rec_count"),
                        F.col("first_bad_line").isNull().alias("ok"), "first_bad_line",
                        F.col("first_bad_width").cast("int").alias("first_bad_width"))


def candidate_lines(lines: DataFrame, widths: dict[str, int | None]) -> DataFrame:
    """Lines of candidate files, chosen by expressions on the path alone."""
    base = names.base_name(F.col("file_path"))
    return lines.filter(names.is_ext(base) & names.name_table(base).isin(list(widths)))


def ledger_loaded(ledger: DataFrame) -> DataFrame:
    """Distinct checksums the ledger records as loaded."""
    return ledger.filter(F.col("state") == "loaded").select("md5").distinct()


def file_gate(spark: SparkSession, files: DataFrame, lines: DataFrame,
              widths: dict[str, int | None], ledger: DataFrame,
              order_by: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per candidate with its facts and gate verdict (materialised).

    Columns: ``file_path, modification_time, table_name, col_count, valid_name,
    data_date, extract_ts, md5, length, rec_count, first_bad_line,
    first_bad_width, in_ledger, rejected, verdict``. ``order_by`` decides which
    of several candidates with equal content comes first.
    """
    # Name checks run once per file; the (materialised) candidate table is then
    # joined to the lines, so no line is parsed and no check is copied onto lines.
    listed = list(widths)
    cand_files = fo.with_name_parts(files.select("file_path", "modification_time")).filter(
        names.is_ext(F.col("base_name")) & F.col("name_table").isin(listed))
    cand_files = cut_lineage(cand_files.select(
        "file_path", "modification_time", F.col("name_table").alias("table_name"),
        lookup(widths, F.col("name_table")).alias("col_count"), "valid_name", "data_date",
        "extract_ts"), "candidate-files")
    cand = lines.join(broadcast_if_small(cand_files.select("file_path", "col_count")),
                      "file_path")
    facts = cut_lineage(fo.file_sizes(cand, F.col("col_count")), "file-facts")
    digests = fo.file_digests(cand)
    seen = ledger_loaded(ledger).withColumn("in_ledger", F.lit(True))
    g = (facts.join(cand_files, "file_path").join(digests, "file_path")
         .join(seen, "md5", "left")
         .select("file_path", "modification_time", "table_name", "col_count", "valid_name",
                 "data_date", "extract_ts", "md5",
                 F.col("n_bytes").cast("bigint").alias("length"),
                 F.col("n_lines").alias("rec_count"), "first_bad_line",
                 F.col("first_bad_width").cast("int").alias("first_bad_width"),
                 F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger")))
    g = g.withColumn("rejected", F.col("first_bad_line").isNotNull() | ~F.col("valid_name"))
    # Candidates per checksum are few, so this window's partitions stay small.
    first = Window.partitionBy("md5", "rejected").orderBy(*order_by)
    g = g.withColumn("run_rank", F.row_number().over(first))
    verdict = (F.when(F.col("in_ledger"), F.lit("duplicate"))
               .when(F.col("rejected"), F.lit("rejected"))
               .when(F.col("run_rank") > 1, F.lit("duplicate"))
               .otherwise(F.lit("fresh")))
    return cut_lineage(g.withColumn("verdict", verdict).drop("run_rank"))


def extract_file_gate(gate: DataFrame) -> DataFrame:
    return gate.select("file_path", "table_name", "md5", "rec_count", "first_bad_line",
                       "first_bad_width", "verdict")


def drop_seen_files(gate: DataFrame) -> DataFrame:
    """Gate-passing files with ``seen`` = 'ledger', 'run' or null (fresh)."""
    passing = gate.filter(~F.col("rejected"))
    seen = (F.when(F.col("in_ledger"), F.lit("ledger"))
            .when(F.col("verdict") == "duplicate", F.lit("run")))
    return passing.select("file_path", "md5", seen.alias("seen"))


def duplicate_content_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sets of two or more non-empty files with identical bytes."""
    sums = fo.file_checksums(files, lines)
    return (sums.filter(F.col("length") > 0).groupBy("md5")
            .agg(F.count(F.lit(1)).cast("int").alias("n_files"),
                 F.sort_array(F.collect_list("file_path")).alias("paths"),
                 F.max("length").alias("length"))
            .filter(F.col("n_files") >= 2)
            .select("md5", "n_files", "paths", "length"))


def route_files(listed: DataFrame, discovered: DataFrame) -> DataFrame:
    """Listed tables with their discovered files; tables without files get 'no_files'."""
    f = discovered.select("file_path", table_of(F.col("file_path")).alias("name_table"))
    f = f.filter(F.col("name_table").isNotNull())
    tables = broadcast_if_small(listed.select("table_name", "col_count"))
    j = tables.join(f, tables["table_name"] == f["name_table"], "left")
    return j.select("table_name", "col_count", "file_path",
                    F.when(F.col("file_path").isNull(), F.lit("no_files"))
                    .otherwise(F.lit("file")).alias("route"))


def files_by_table(discovered: DataFrame) -> DataFrame:
    """Discovered files grouped by name table, paths in code-point order."""
    f = discovered.select("file_path", table_of(F.col("file_path")).alias("table_name"))
    return (f.filter(F.col("table_name").isNotNull()).groupBy("table_name")
            .agg(F.sort_array(F.collect_set("file_path")).alias("paths"))
            .withColumn("n_files", F.size("paths").cast("int")))
