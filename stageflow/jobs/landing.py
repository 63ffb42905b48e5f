"""Jobs over a landing folder described by tables in ``data_dir``.

Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame; jobs that
write (staging tables, ledger rows, logs) write under ``out_dir``, by default a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.functions.audit import add_audit_columns as _add_audit
from stageflow.functions.audit import row_key
from stageflow.functions.hashing import fields_hash
from stageflow.operators import files as fo
from stageflow.operators import gate as gt
from stageflow.operators import ledger as lg
from stageflow.operators import profiles as pf
from stageflow.operators import records as rc
from stageflow.plans import feed_load as fl
from stageflow.plans import staging_load as sl
from stageflow.session import broadcast_if_small, cut_lineage, scratch_path
from stageflow.sources import sorted_files as sf
from stageflow.sources import staging as st
from stageflow.sources.tables import Tables, listed_widths, load_specs, parse_table_list


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.UTC).replace(tzinfo=None, microsecond=0)


def _gate(spark: SparkSession, t: Tables) -> DataFrame:
    return gt.file_gate(spark, t.landing_files, t.extract_lines, listed_widths(t.load_list),
                        t.file_ledger)


def _load(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None,
          out_dir: str | None, write: bool = True, **kw) -> sl.LoadResult:
    t = Tables(spark, data_dir)
    target = (out_dir or scratch_path(spark, "staging")) if write else None
    return sl.staging_load_batch(spark, sl.LoadInputs.from_tables(t), run_ts or _now(), target,
                                 **kw)


# --- discovery and names -------------------------------------------------------------

def discover_extract_files(spark: SparkSession, data_dir: str, root: str = "/landing/",
                           glob: str = "*.EXT", exclude_suffix: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return fo.discover_files(t.landing_files, t.extract_lines, root, glob, exclude_suffix)


def parse_extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fo.with_name_parts(Tables(spark, data_dir).landing_files)
    return f.filter(F.col("name_table").isNotNull()).select(
        "file_path", F.col("name_table").alias("table_name"), "data_date", "extract_ts")


def validate_extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Tables(spark, data_dir).landing_files
    base = names.base_name(F.col("file_path"))
    return f.filter(names.is_ext(base)).select(
        "file_path", names.valid_name(base).alias("name_ok"), names.name_reason(base).alias("reason"))


def route_files_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.route_files(parse_table_list(t.load_list),
                          fo.discover_files(t.landing_files, t.extract_lines))


def files_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.files_by_table(fo.discover_files(t.landing_files, t.extract_lines))


def parse_table_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table_list(Tables(spark, data_dir).load_list)


def landing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fo.landing_exceptions(t.landing_files, t.extract_lines, parse_table_list(t.load_list))


# --- checksums and the gate ----------------------------------------------------------

def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fo.file_checksums(t.landing_files, t.extract_lines)


def hot_file_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fo.hot_file_checksum(t.landing_files, t.extract_lines)


def duplicate_content_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.duplicate_content_files(t.landing_files, t.extract_lines)


def extract_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return gt.extract_file_gate(_gate(spark, Tables(spark, data_dir)))


def drop_seen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return gt.drop_seen_files(_gate(spark, Tables(spark, data_dir)))


def reload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.reload_candidates(_gate(spark, t), t.file_ledger)


# --- widths and fields -----------------------------------------------------------------

def field_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.field_count_check(t.extract_lines, listed_widths(t.load_list))


def token_count_check(spark: SparkSession, data_dir: str, separators: str = "\t") -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.token_count_check(t.extract_lines, listed_widths(t.load_list), separators)


def validate_file_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gt.validate_file_widths(t.extract_lines, listed_widths(t.load_list))


def width_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.width_error_profile(t.extract_lines, listed_widths(t.load_list))


def split_extract_fields(spark: SparkSession, data_dir: str, table: str = "USAGE_EVENT"
                         ) -> DataFrame:
    t = Tables(spark, data_dir)
    spec = load_specs(t.column_map)[table]
    return rc.split_named_fields(rc.lines_of_table(t.extract_lines, table), spec, "field_name")


def map_extract_columns(spark: SparkSession, data_dir: str, table: str = "PAYMENT_TXN"
                        ) -> DataFrame:
    t = Tables(spark, data_dir)
    spec = load_specs(t.column_map)[table]
    return rc.split_named_fields(rc.lines_of_table(t.extract_lines, table), spec, "column_name")


def cast_extract_records(spark: SparkSession, data_dir: str, table: str = "PAYMENT_TXN"
                         ) -> DataFrame:
    """Typed records of a table's files whose every line has the listed width."""
    t = Tables(spark, data_dir)
    widths = listed_widths(t.load_list)
    spec = load_specs(t.column_map)[table]
    lines = rc.lines_of_table(t.extract_lines, table)
    ok = cut_lineage(gt.validate_file_widths(lines, widths).filter("ok").select("file_path"),
                     "width-ok-files")
    lines = lines.join(broadcast_if_small(ok), "file_path", "left_semi")
    return rc.cast_records(lines, spec)


def multi_column_row_hash(spark: SparkSession, data_dir: str, table: str = "USAGE_EVENT",
                          n_fields: int = 12) -> DataFrame:
    from stageflow.functions.fields import split_fields
    t = Tables(spark, data_dir)
    lines = rc.lines_of_table(t.extract_lines, table)
    return lines.select("file_path", "line_no",
                        fields_hash(split_fields(F.col("value"), n_fields)).alias("row_hash"))


def lenient_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.lenient_date_normalization(t.extract_lines, load_specs(t.column_map))


def strict_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.strict_date_normalization(t.extract_lines, load_specs(t.column_map))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.date_format_profile(t.extract_lines, load_specs(t.column_map))


# --- audit columns -----------------------------------------------------------------------

def add_audit_columns(spark: SparkSession, data_dir: str, batch_id: str = "20250329060000",
                      user_id: str = "stageflow", source_system: str = "LANDING",
                      load_ts: _dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    files = pf.valid_files(t.landing_files).select("file_path", "extract_ts", "data_date")
    lines = t.extract_lines.select("file_path", "line_no").join(
        broadcast_if_small(files), "file_path")
    return _add_audit(lines, batch_id, user_id, source_system, load_ts or _now())


def row_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).extract_lines
    return lines.select("file_path", "line_no", row_key().alias("etl_unique_key"))


# --- the staging load and its reports --------------------------------------------------

def staging_load_batch(spark: SparkSession, data_dir: str,
                       run_ts: _dt.datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, run_ts, out_dir).verdicts


def staged_usage_events(spark: SparkSession, data_dir: str,
                        run_ts: _dt.datetime | None = None, user_id: str = "stageflow",
                        source_system: str = "LANDING", out_dir: str | None = None
                        ) -> DataFrame:
    res = _load(spark, data_dir, run_ts, out_dir, user_id=user_id, source_system=source_system)
    return sl.read_staging(spark, res.target_dir, "USAGE_EVENT", res.run_id)


def strict_staging_load(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """A load in which one badly named file stops its table before any row is written."""
    return sl.table_report(_load(spark, data_dir, run_ts, out_dir, strict=True))


def sorted_bulk_write(spark: SparkSession, data_dir: str,
                      partition_by: tuple[str, ...] = ("data_date", "event_type"),
                      sort_by: tuple[str, ...] = ("subscriber_id", "start_time"),
                      run_ts: _dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Usage rows of one load, written partitioned and sorted; rows and subscribers per partition."""
    run_ts, t = run_ts or _now(), Tables(spark, data_dir)
    res = _load(spark, data_dir, run_ts, None, write=False)
    specs = load_specs(t.column_map)
    none = t.extract_lines.limit(0).withColumn("table_name", F.lit("USAGE_EVENT"))
    converted = res.converted if "USAGE_EVENT" in res.converted else sl.convert_staged(
        none, specs, ["USAGE_EVENT"])
    rows = sl.accepted_rows(converted["USAGE_EVENT"], specs["USAGE_EVENT"], res.batch_id, "stageflow",
                            "LANDING", run_ts)
    written = sf.write_sorted(rows, out_dir or scratch_path(spark, "sorted-usage"), res.batch_id,
                              partition_by, sort_by)
    return written.groupBy(*partition_by).agg(
        F.count("*").alias("rows_written"), F.min("subscriber_id").alias("min_subscriber_id"),
        F.max("subscriber_id").alias("max_subscriber_id"))


def quarantine_rejected_records(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Lines of loaded or failed files that do not convert (also written as a table)."""
    res = _load(spark, data_dir, None, None, write=False)
    target = out_dir or scratch_path(spark, "quarantine")
    res.quarantine().write.parquet(target)
    return spark.read.parquet(target)


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a revised column map would do for the quarantined lines."""
    revised = load_specs(Tables(spark, data_dir).column_map_revised)
    return sl.reload_report(spark, quarantine_rejected_records(spark, data_dir), revised)


def configured_feed_load(spark: SparkSession, data_dir: str, output_pattern: str = fl.OUTPUT_PATTERN,
                         out_dir: str | None = None) -> DataFrame:
    """Call records of all partners, each read in its own format."""
    t = Tables(spark, data_dir)
    return fl.load_feeds(t.partner_lines, t.feed_formats, out_dir, output_pattern).records


def rejected_records_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.rejected_records_summary(quarantine_rejected_records(spark, data_dir))


def load_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _load(spark, data_dir, None, None, write=False).verdicts
    return (v.filter(F.col("outcome").isin("loaded", "failed"))
            .select("file_path", "table_name", "processed", "inserted",
                    (F.col("processed") - F.col("inserted")).alias("rejected")))


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.reconcile(_load(spark, data_dir, None, None, write=False).verdicts)


def ledger_update(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """The ledger rows the load appended (read back from the ledger it wrote)."""
    res = _load(spark, data_dir, run_ts, out_dir)
    return (spark.read.parquet(f"{res.target_dir}/{sl.LEDGER_DIR}")
            .filter(F.col("load_run") == res.run_id).drop("load_run"))


def partitioned_staging_write(spark: SparkSession, data_dir: str,
                              run_ts: _dt.datetime | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Staging rows of all tables written partitioned by table and data date."""
    t = Tables(spark, data_dir)
    run_ts = run_ts or _now()
    res = _load(spark, data_dir, run_ts, None, write=False)
    target = out_dir or scratch_path(spark, "staging-by-date")
    return st.write_partitioned_staging(spark, res.converted, load_specs(t.column_map),
                                        res.batch_id, run_ts, target)


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.batch_status(Tables(spark, data_dir).load_history)


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.ledger_current_state(Tables(spark, data_dir).file_ledger)


def file_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.file_retry_history(Tables(spark, data_dir).load_history)


def batch_retry_until_closed(spark: SparkSession, data_dir: str,
                             run_ts: _dt.datetime | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Rerun the load (same target, so the open batch id is reused) until the batch
    closes or a run leaves the same files rejected and failed as the one before.
    Returns every run's verdicts with ``run_no``."""
    t = Tables(spark, data_dir)
    target = out_dir or scratch_path(spark, "retry")
    start = run_ts or _now()
    results, previous = [], None
    for k in count():
        res = sl.staging_load_batch(spark, sl.LoadInputs.from_tables(t),
                                    start + _dt.timedelta(minutes=k), target)
        v = res.verdicts.withColumn("run_no", F.lit(k + 1))
        results.append(v)
        problems = v.filter(F.col("outcome").isin("rejected", "failed")).agg(
            F.count("*"), F.sum(F.xxhash64("file_path", "outcome").cast("decimal(38,0)"))).first()
        if problems[0] == 0 or problems == previous:
            break
        previous = problems
    out = results[0]
    for v in results[1:]:
        out = out.unionByName(v)
    return out


# --- profiles --------------------------------------------------------------------------

def daily_table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.daily_table_volumes(t.landing_files, t.extract_lines)


def missing_extract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pf.missing_extract_days(t.landing_files, t.extract_lines,
                                   list(listed_widths(t.load_list)))


def late_extracts(spark: SparkSession, data_dir: str, max_lag_days: int = 1) -> DataFrame:
    return pf.late_extracts(Tables(spark, data_dir).landing_files, max_lag_days)


def extract_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.extract_file_stats(Tables(spark, data_dir).extract_lines)


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_distinct_lines(Tables(spark, data_dir).extract_lines)


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_line_length_quantiles(Tables(spark, data_dir).extract_lines)


def approx_frequent_subscribers(spark: SparkSession, data_dir: str, share: float = 0.01
                                ) -> DataFrame:
    return pf.frequent_keys(Tables(spark, data_dir).extract_lines, "USAGE_EVENT", 2, share)


def load_run_summary(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Per listed table after one staging load: files by outcome, and the rows staged
    and quarantined, counted back from the tables the load wrote."""
    res = _load(spark, data_dir, run_ts, out_dir)
    v = res.verdicts
    files = v.groupBy("table_name").agg(
        F.count("file_path").alias("n_files"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}")
          for o in ("loaded", "failed", "rejected", "duplicate")])
    staged = []
    for t in sorted(r.table_name for r in v.filter(F.col("outcome").isin("loaded", "failed"))
                    .select("table_name").distinct().collect()):
        staged.append(sl.staged_count(spark, res.target_dir, t, res.run_id)
                      .select(F.lit(t).alias("table_name"), "rows_staged"))
    staged_df = sl._union(staged, "table_name string, rows_staged bigint")
    quarantined = (spark.read.parquet(f"{res.target_dir}/{sl.QUARANTINE_DIR}")
                   .filter(F.col("load_run") == res.run_id)
                   .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined")))
    return (files.join(staged_df, "table_name", "left").join(quarantined, "table_name", "left")
            .select("table_name", "n_files", "n_loaded", "n_failed", "n_rejected",
                    "n_duplicate",
                    F.coalesce(F.col("rows_staged"), F.lit(0)).cast("bigint").alias("rows_staged"),
                    F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint")
                    .alias("rows_quarantined")))
