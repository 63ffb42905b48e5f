"""Profiles of the landing folder for operators: volumes, gaps, lateness, shapes.

All are aggregations with map-side partial aggregation; per-file facts are
computed once per file and joined to the (much smaller) file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions import dates as dt
from stageflow.functions.fields import field_count
from stageflow.operators import files as fo
from stageflow.operators.gate import listed_lines
from stageflow.operators.records import with_table
from stageflow.session import broadcast_if_small, cut_lineage
from stageflow.sources.tables import TableSpec, lookup


def valid_files(files: DataFrame) -> DataFrame:
    """Validly named landing files with their name parts, written once.

    Materialising the small file table keeps the name checks off the line
    table: otherwise the optimizer copies them onto every line through the
    join on ``file_path``.
    """
    return cut_lineage(fo.with_name_parts(files).filter(F.col("valid_name")), "valid-files")


def daily_table_volumes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files, lines and bytes per name table and data date (valid, non-empty files)."""
    valid = valid_files(files)
    sizes = fo.file_sizes(lines.join(broadcast_if_small(valid.select("file_path")), "file_path",
                                     "left_semi"))
    f = valid.select("file_path", F.col("name_table").alias("table_name"), "data_date")
    return (f.join(sizes, "file_path").groupBy("table_name", "data_date").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes")))


def missing_extract_days(files: DataFrame, lines: DataFrame, listed_tables: list[str]
                         ) -> DataFrame:
    """Calendar days strictly between a listed table's first and last delivery without a file."""
    present = lines.select("file_path").distinct()
    f = (valid_files(files).filter(F.col("name_table").isin(listed_tables))
         .join(present, "file_path", "left_semi")
         .select(F.col("name_table").alias("table_name"), "data_date").distinct())
    span = f.groupBy("table_name").agg(F.min("data_date").alias("lo"),
                                       F.max("data_date").alias("hi"))
    days = span.filter(F.datediff("hi", "lo") >= 2).select(
        "table_name", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))
        .alias("missing_date"))
    return days.join(f.withColumnRenamed("data_date", "missing_date"),
                     ["table_name", "missing_date"], "left_anti")


def late_extracts(files: DataFrame, max_lag_days: int = 1) -> DataFrame:
    f = valid_files(files).withColumn("extract_date", F.to_date(F.col("extract_ts")))
    lag = F.datediff("extract_date", "data_date")
    return (f.withColumn("lag_days", lag.cast("int")).filter(F.col("lag_days") > max_lag_days)
            .select("file_path", F.col("name_table").alias("table_name"), "data_date",
                    "extract_date", "lag_days", F.col("modification_time").alias("arrived")))


def width_error_profile(lines: DataFrame, widths: dict[str, int | None]) -> DataFrame:
    """Per listed table and field count: lines, files and the first file."""
    l2 = listed_lines(lines, widths).select(
        "table_name", field_count(F.col("value")).alias("n_fields"),
        lookup(widths, F.col("table_name")).alias("expected"), "file_path")
    return l2.groupBy("table_name", "n_fields").agg(
        F.first("expected").alias("expected"), F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_path").alias("n_files"), F.min("file_path").alias("first_file"))


def date_values(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """``(file_path, line_no, table_name, column_name, raw)``: every date field a line has."""
    rows = []
    for t, spec in sorted(specs.items()):
        for c in spec.columns:
            if c.date_field:
                rows.append(F.struct(F.lit(t).alias("t"), F.lit(c.position).alias("p"),
                                     F.lit(c.column_name).alias("c")))
    if not rows:
        return lines.sparkSession.createDataFrame(
            [], "file_path string, line_no bigint, table_name string, column_name string, "
                "raw string")
    date_fields = F.filter(F.array(*rows), lambda s: s["t"] == F.col("table_name"))
    l2 = (with_table(lines, list(specs))
          .withColumn("_fields", F.when(F.col("value") != "",
                                        F.split(F.col("value"), "\t", -1))))
    e = l2.select("file_path", "line_no", "table_name", "_fields",
                  F.explode(date_fields).alias("d"))
    return (e.filter(F.col("d.p") <= F.size("_fields"))
            .select("file_path", "line_no", "table_name", F.col("d.c").alias("column_name"),
                    F.get(F.col("_fields"), F.col("d.p") - 1).alias("raw")))


def lenient_date_normalization(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    v = dt.with_lenient(date_values(lines, specs), "raw", "_ts")
    return v.select("file_path", "line_no", "column_name", "raw",
                    F.coalesce(F.date_format("_ts", dt.OUTPUT_PATTERN), F.col("raw"))
                    .alias("normalized"))


def strict_date_normalization(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    v = date_values(lines, specs).withColumn("_ts", dt.strict_timestamp(F.col("raw")))
    return v.select("file_path", "line_no", "column_name", "raw",
                    F.col("_ts").isNotNull().alias("parsed"),
                    F.coalesce(F.date_format("_ts", dt.OUTPUT_PATTERN), F.col("raw"))
                    .alias("normalized"))


def date_format_profile(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    v = date_values(lines, specs)
    v = dt.with_lenient(v.withColumn("_strict", dt.strict_timestamp(F.col("raw"))), "raw",
                        "_lenient")
    n = F.length("raw")
    strict_ok = F.col("_strict").isNotNull()
    shape = (F.when(F.col("raw") == "", F.lit("empty"))
             .when(strict_ok & (n == 19), F.lit("seconds"))
             .when(strict_ok & (n == 16), F.lit("minutes"))
             .when(strict_ok & (n == 13), F.lit("hours"))
             .when(strict_ok & (n == 10), F.lit("date"))
             .when(F.col("_lenient").isNotNull(), F.lit("lenient"))
             .otherwise(F.lit("unreadable")))
    return (v.withColumn("shape", shape).groupBy("table_name", "column_name", "shape")
            .agg(F.count(F.lit(1)).alias("n_values"), F.min("raw").alias("example")))


def extract_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, bytes, distinct, empty, CR-ended, BOM, non-ASCII and longest line."""
    v = F.col("value")
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(fo.line_bytes(v)).cast("bigint").alias("n_bytes"),
        F.count_distinct(v).alias("n_distinct"),
        F.count_if(v == "").alias("n_empty"),
        F.count_if(v.endswith("\r")).alias("n_cr"),
        F.min(F.struct(F.col("line_no"), v.startswith("\ufeff").alias("bom"))).alias("first"),
        F.count_if(v.rlike("[^\\x00-\\x7f]")).alias("n_non_ascii"),
        F.max(F.length(v)).cast("int").alias("max_chars"))
    return per_file.select("file_path", "n_lines", "n_bytes", "n_distinct", "n_empty", "n_cr",
                           F.col("first.bom").alias("has_bom"), "n_non_ascii", "max_chars")


def rejected_records_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("field_value").alias("n_values"),
        F.min("field_value").alias("example"))


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.01, exact_below: int = 2000
                          ) -> DataFrame:
    """Lines and estimated distinct lines per name table.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% keeps the
    estimate within 5% at far beyond 99% confidence). Tables whose estimate is
    below ``exact_below`` are recounted exactly, which is cheap for them.
    """
    t = with_table(lines).select("table_name", "value")
    approx = t.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(F.md5("value"), rsd).alias("approx_distinct"))
    approx = cut_lineage(approx)
    small = approx.filter(F.col("approx_distinct") < exact_below).select("table_name")
    exact = (t.join(broadcast_if_small(small), "table_name", "left_semi")
             .groupBy("table_name").agg(F.count_distinct("value").alias("exact")))
    return (approx.join(exact, "table_name", "left")
            .select("table_name", "n_lines",
                    F.coalesce(F.col("exact"), F.col("approx_distinct")).cast("bigint")
                    .alias("approx_distinct")))


def approx_line_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90, p99 (rank error about 1/``accuracy``) and exact max of line lengths."""
    t = with_table(lines).select("table_name", F.length("value").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"),
                                        F.max("len").cast("int").alias("max_len"))
            .select("table_name", "n_lines", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"), "max_len"))


def frequent_keys(lines: DataFrame, table: str, position: int, share: float = 0.01
                  ) -> DataFrame:
    """Keys (field ``position``, trimmed) holding at least ``share`` of a table's keyed lines.

    Counts are exact: a partially aggregated count per key (a hot key is
    combined map-side before the shuffle) and one total.
    """
    from stageflow.operators.records import lines_of_table
    key = F.regexp_replace(F.get(F.split(F.col("value"), "\t", -1), position - 1),
                           r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    k = (lines_of_table(lines, table).select(F.when(F.col("value") != "", key).alias("k"))
         .filter(F.col("k").isNotNull() & (F.col("k") != "")))
    total = k.count()
    counts = k.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= F.lit(total * share))
            .select(F.col("k").alias("subscriber_key"), F.col("n").alias("approx_count")))
