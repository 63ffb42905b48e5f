"""The staging load: landing folder to typed staging tables, with a verdict per file.

Stages (each a distributed DataFrame step; only names, paths and counts reach
the driver):

1. batch id -- reuse the newest batch while it is open, else the run time;
2. gate -- checksum, width and name checks, seen-content rule
   (:func:`stageflow.operators.gate.file_gate`);
3. conversion check -- every line of each fresh file is converted and those that
   fail are kept; a file is ``loaded`` when every line converts, else ``failed``;
4. writes, in this order: the accepted rows of each table (one write per table
   over all its files), the quarantined lines, then the ledger rows, then the
   verdicts. Data is always committed before the ledger rows describing it.

Restarts. Every write goes to a ``load_run=<batch>-<run time>`` partition and
uses dynamic partition overwrite, so running the same load again replaces a
stopped attempt's partial output instead of adding to it. Ledger and history
rows of the same run are ignored when the run recomputes its verdicts, so a
file committed before a stop is not taken for a duplicate of itself.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stageflow.functions.audit import AUDIT_COLUMNS, add_audit_columns, ntz_literal
from stageflow.operators import gate as gt
from stageflow.operators.ledger import open_batch_id
from stageflow.operators.records import field_at, name_at, table_of, with_conversions, with_fields
from stageflow.session import broadcast_if_small, cut_lineage, scratch_path
from stageflow.sources.tables import TableSpec, listed_widths, load_specs, parse_table_list

VERDICT_COLUMNS = ("batch_id", "table_name", "file_path", "outcome", "rec_count", "processed",
                   "inserted")
LEDGER_DIR, HISTORY_DIR, QUARANTINE_DIR = "_ledger", "_history", "quarantine"
# Narrow rows of a whole table fit one Parquet row group, which only one task can read.
ROWS_PER_FILE = 50_000


@dataclass
class LoadInputs:
    """The landing area and control tables a load reads."""

    files: DataFrame
    lines: DataFrame
    load_list: DataFrame
    column_map: DataFrame
    ledger: DataFrame
    history: DataFrame

    @classmethod
    def from_tables(cls, tables) -> LoadInputs:
        return cls(tables.landing_files, tables.extract_lines, tables.load_list,
                   tables.column_map, tables.file_ledger, tables.load_history)


@dataclass
class LoadResult:
    batch_id: str
    run_id: str
    verdicts: DataFrame
    gate: DataFrame
    target_dir: str | None
    fresh_lines: DataFrame | None = None
    converted: dict[str, DataFrame] | None = None
    failing: DataFrame | None = None

    def quarantine(self) -> DataFrame:
        """Lines of loaded or failed files that do not convert, with the failing field."""
        return self.failing.select(*_quarantine_select())


def _read_own(spark: SparkSession, path: str | None, like: DataFrame) -> DataFrame | None:
    if not path:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def effective_state(spark: SparkSession, base: DataFrame, target_dir: str | None, name: str,
                    exclude_run: str | None = None) -> DataFrame:
    """A control table: the given rows plus those earlier runs appended under ``target_dir``."""
    own = _read_own(spark, f"{target_dir}/{name}" if target_dir else None, base)
    if own is None:
        return base
    if exclude_run is not None:
        own = own.filter(F.col("load_run") != exclude_run)
    return base.unionByName(own.select(*base.columns))


def batch_id_for(history: DataFrame, run_ts: _dt.datetime) -> str:
    return open_batch_id(history) or run_ts.strftime("%Y%m%d%H%M%S")


def _chosen(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files in ``files`` with the files' columns (name table at least).

    The per-file columns come from the small file table through a (size-checked)
    broadcast join, so nothing is parsed from the path on every line.
    """
    if "table_name" not in files.columns:
        files = files.withColumn("table_name", table_of(F.col("file_path")))
    keep = [c for c in ("file_path", "table_name", "extract_ts", "data_date") if c in files.columns]
    return lines.join(broadcast_if_small(files.select(*keep)), "file_path")


def _quarantine_select() -> list:
    return ["file_path", "line_no", "table_name", F.col("fail_column").alias("column_name"),
            field_at(F.col("fail_pos")).alias("field_value"), "value"]


def _union(frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_lines(spark: SparkSession, lines: DataFrame, fresh: DataFrame) -> DataFrame:
    """The lines of the fresh files, written once, by table, in the shared folder."""
    staged = scratch_path(spark, "fresh-lines")
    rows = _chosen(lines, fresh)
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("table_name").parquet(staged)
    return spark.read.schema(rows.schema).parquet(staged)


def convert_staged(staged: DataFrame, specs: dict[str, TableSpec],
                   tables: list[str]) -> dict[str, DataFrame]:
    """Each table's staged lines with their typed columns.

    Also holds ``fail_pos``/``fail_column`` (the first field that does not convert) and
    ``value``, the text of the line (all three null when the line converts), and the
    per-file columns carried by ``staged``. Lines are converted when a result is read:
    that costs less than writing all typed columns once more and reading them back.
    """
    carried = [c for c in ("extract_ts", "data_date") if c in staged.columns]

    def one(spec: TableSpec) -> DataFrame:
        df = with_conversions(with_fields(staged.filter(F.col("table_name") == spec.name)), spec)
        # Of a line that converts, the typed columns say it all.
        return df.select(
            "file_path", "line_no", F.when(F.col("_cpos").isNotNull(), F.col("value")).alias("value"),
            *carried, F.col("_cpos").alias("fail_pos"), name_at(spec, F.col("_cpos")).alias("fail_column"),
            *[F.col(f"_cv{c.position}").alias(c.column_name) for c in spec.columns])

    return {t: one(specs[t]) for t in sorted(set(tables)) if t in specs}


def all_lines(converted: dict[str, DataFrame]) -> DataFrame:
    """The lines of all tables without their typed columns."""
    return _union([c.select("file_path", "line_no", F.lit(t).alias("table_name"), "value", "fail_pos",
                            "fail_column") for t, c in converted.items()],
                  "file_path string, line_no bigint, table_name string, value string, "
                  "fail_pos int, fail_column string")


def conversion_counts(staged: DataFrame, converted: dict[str, DataFrame], failing: DataFrame) -> DataFrame:
    """Per file of the converted tables: lines ``processed`` and those that convert (``inserted``)."""
    lines = staged.filter(F.col("table_name").isin(list(converted))).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("processed"))
    failed = failing.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_failed"))
    return lines.join(failed, "file_path", "left").select(
        "file_path", "processed",
        (F.col("processed") - F.coalesce("n_failed", F.lit(0))).alias("inserted"))


def reload_report(spark: SparkSession, quarantined: DataFrame,
                  revised: dict[str, TableSpec]) -> DataFrame:
    """Which quarantined lines would load under a revised column map, and what still stops the others.

    ``quarantined`` has file_path, line_no, table_name, column_name and value. Whole lines
    are converted again; nothing but an intermediate copy is written.
    """
    tables = [r.table_name for r in quarantined.select("table_name").distinct().collect()]
    again = [c.select("file_path", "line_no", F.col("fail_pos").isNull().alias("would_load"),
                      F.col("fail_column").alias("new_column"))
             for c in convert_staged(quarantined, revised, tables).values()]
    again = _union(again, "file_path string, line_no bigint, would_load boolean, new_column string")
    return quarantined.join(again, ["file_path", "line_no"]).select(
        "file_path", "line_no", "table_name", F.col("column_name").alias("old_column"), "would_load", "new_column")


def accepted_rows(converted: DataFrame, spec: TableSpec, batch_id: str, user_id: str,
                  source_system: str, run_ts: _dt.datetime,
                  file_column: str | None = None) -> DataFrame:
    """Staging rows of one table from its converted lines: accepted ones, with audit columns.

    ``file_column`` names a further column for the path of each row's file.
    """
    rows = add_audit_columns(converted, batch_id, user_id, source_system, run_ts)
    return rows.filter(F.col("fail_pos").isNull()).select(
        *[c.column_name for c in spec.columns], *AUDIT_COLUMNS,
        *([F.col("file_path").alias(file_column)] if file_column else []))


def _write(df: DataFrame, path: str, run_id: str) -> None:
    (df.withColumn("load_run", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_run").parquet(path))


def read_staging(spark: SparkSession, target_dir: str, table: str,
                 run_id: str | None = None) -> DataFrame:
    """A staging table written by :func:`staging_load_batch` (optionally one run of it).

    A file that was loaded again counts with the rows of its latest run alone, so
    a retry replaces what the failed run had staged.
    """
    df = spark.read.parquet(f"{target_dir}/stg_{table.lower()}")
    if run_id is not None:
        df = df.filter(F.col("load_run") == run_id)
    else:
        latest = df.groupBy("load_file").agg(F.max("load_run").alias("load_run"))
        df = df.join(latest, ["load_file", "load_run"], "left_semi")
    return df.drop("load_run", "load_file")


def staged_count(spark: SparkSession, target_dir: str, table: str, run_id: str) -> DataFrame:
    """How many rows a run staged for a table, 0 where it accepted none (``rows_staged``)."""
    rows = spark.read.schema("load_run string").parquet(f"{target_dir}/stg_{table.lower()}")
    return rows.agg(F.count_if(F.col("load_run") == run_id).alias("rows_staged"))


def staging_load_batch(spark: SparkSession, inputs: LoadInputs, run_ts: _dt.datetime,
                       target_dir: str | None, user_id: str = "stageflow",
                       source_system: str = "LANDING",
                       on_step: Callable[[str], None] | None = None,
                       strict: bool = False) -> LoadResult:
    """Run one staging load and return its verdicts (one row per candidate file).

    With ``target_dir`` None nothing is written and the verdicts are only
    computed. ``on_step`` is called after each commit with a step name
    (``data:<TABLE>``, ``quarantine``, ``ledger``, ``history``).

    With ``strict`` a badly named file of new content stops its whole table: the
    table's other fresh files get the outcome ``held``, nothing of them is written,
    and a later run can load them.
    """
    widths = listed_widths(inputs.load_list)
    specs = load_specs(inputs.column_map)
    listed = parse_table_list(inputs.load_list)
    run_stamp = run_ts.strftime("%Y%m%d%H%M%S")
    history = effective_state(spark, inputs.history, target_dir, HISTORY_DIR)
    # A restart of this very run must not see its own history rows either.
    for_batch = history
    own_hist = _read_own(spark, f"{target_dir}/{HISTORY_DIR}" if target_dir else None, history)
    if own_hist is not None:
        for_batch = inputs.history.unionByName(
            own_hist.filter(~F.col("load_run").endswith(f"-{run_stamp}"))
            .select(*inputs.history.columns))
    batch_id = batch_id_for(for_batch, run_ts)
    run_id = f"{batch_id}-{run_stamp}"
    ledger = effective_state(spark, inputs.ledger, target_dir, LEDGER_DIR, exclude_run=run_id)

    gate = gt.file_gate(spark, inputs.files, inputs.lines, widths, ledger)
    if strict:
        gate = hold_tables(gate)
    fresh = gate.filter(F.col("verdict") == "fresh").select("file_path", "table_name",
                                                            "extract_ts", "data_date")
    staged = stage_lines(spark, inputs.lines, fresh)
    converted = convert_staged(staged, specs, [r.table_name for r in fresh.select("table_name")
                                               .distinct().collect()])
    fresh_lines = all_lines(converted)
    failing = cut_lineage(fresh_lines.filter(F.col("fail_pos").isNotNull()), "failing-lines")
    counts = conversion_counts(staged, converted, failing)
    v = gate.join(counts, "file_path", "left")
    outcome = (F.when(F.col("verdict") != "fresh", F.col("verdict"))
               .when(F.col("inserted") == F.col("processed"), F.lit("loaded"))
               .otherwise(F.lit("failed")))
    verdicts = v.select(F.lit(batch_id).alias("batch_id"), "table_name", "file_path",
                        outcome.alias("outcome"), "rec_count", "processed", "inserted",
                        "md5", "length")
    present = verdicts.select(F.col("table_name").alias("t")).distinct()
    empty_tables = (listed.select("table_name").distinct()
                    .join(present, F.col("table_name") == F.col("t"), "left_anti")
                    .select(F.lit(batch_id).alias("batch_id"), "table_name",
                            F.lit(None).cast("string").alias("file_path"),
                            F.lit("no_files").alias("outcome"),
                            F.lit(None).cast("bigint").alias("rec_count"),
                            F.lit(None).cast("bigint").alias("processed"),
                            F.lit(None).cast("bigint").alias("inserted"),
                            F.lit(None).cast("string").alias("md5"),
                            F.lit(None).cast("bigint").alias("length")))
    verdicts = cut_lineage(verdicts.unionByName(empty_tables))

    if target_dir:
        loaded = verdicts.filter(F.col("outcome").isin("loaded", "failed"))
        tables = sorted(r.table_name for r in loaded.select("table_name").distinct().collect()
                        if r.table_name in specs)

        def write_table(t: str) -> str:
            rows = accepted_rows(converted[t], specs[t], batch_id, user_id, source_system,
                                 run_ts, "load_file")
            _write(rows, f"{target_dir}/{specs[t].staging_table}", run_id)
            return t

        # Tables are written by concurrent jobs; each reads only its own partition.
        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 4))) as pool:
            for t in pool.map(write_table, tables):
                if on_step:
                    on_step(f"data:{t}")
        _write(failing.select(*_quarantine_select()),
               f"{target_dir}/{QUARANTINE_DIR}", run_id)
        if on_step:
            on_step("quarantine")
        _write(ledger_rows(verdicts, batch_id, run_ts), f"{target_dir}/{LEDGER_DIR}", run_id)
        if on_step:
            on_step("ledger")
        _write(history_rows(verdicts, run_ts), f"{target_dir}/{HISTORY_DIR}", run_id)
        if on_step:
            on_step("history")
    return LoadResult(batch_id, run_id, verdicts.select(*VERDICT_COLUMNS), gate, target_dir,
                      fresh_lines, converted, failing)


def _badly_named() -> Column:
    return ~F.col("valid_name") & ~F.col("in_ledger")


def hold_tables(gate: DataFrame) -> DataFrame:
    """The gate with the fresh files of every table that has a badly named new file ``held``."""
    stopped = gate.filter(_badly_named()).select("table_name", F.lit(True).alias("stopped")).distinct()
    held = (F.col("verdict") == "fresh") & F.col("stopped").isNotNull()
    return gate.join(stopped, "table_name", "left").withColumn(
        "verdict", F.when(held, F.lit("held")).otherwise(F.col("verdict"))).drop("stopped")


def table_report(result: LoadResult) -> DataFrame:
    """Per listed table of a strict load: its status, candidates, first bad file and rows loaded.

    ``status`` is ``no_files`` without candidates, ``failed`` where a badly named file
    stopped the table, else ``loaded``.
    """
    bad = result.gate.filter(_badly_named()).groupBy("table_name").agg(F.min("file_path").alias("bad_file"))
    tables = result.verdicts.groupBy("table_name").agg(
        F.count("file_path").alias("n_files"), F.sum("inserted").alias("inserted"))
    status = (F.when(F.col("n_files") == 0, "no_files").when(F.col("bad_file").isNotNull(), "failed")
              .otherwise("loaded"))
    return tables.join(bad, "table_name", "left").select(
        "table_name", status.alias("status"), "n_files", "bad_file",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("rows_inserted"))


def ledger_rows(verdicts: DataFrame, batch_id: str, run_ts: _dt.datetime) -> DataFrame:
    """The ledger rows a load appends: each candidate's checksum and outcome."""
    return (verdicts.filter(F.col("file_path").isNotNull())
            .select("md5", "file_path", F.lit(batch_id).alias("batch_id"),
                    F.col("outcome").alias("state"), ntz_literal(run_ts).alias("recorded_at")))


def reconcile(verdicts: DataFrame) -> DataFrame:
    """Non-duplicate candidates with counts and an ok/problem status."""
    v = verdicts.filter(F.col("outcome").isin("loaded", "failed", "rejected"))
    ok = ((F.col("rec_count") == F.col("processed")) & (F.col("rec_count") == F.col("inserted")))
    return v.select("file_path", "rec_count", "processed", "inserted",
                    F.when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
                    .otherwise(F.lit("problem")).alias("status"))


def history_rows(verdicts: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Verdict rows appended to the load history (reconciled files only)."""
    r = reconcile(verdicts).alias("r").join(
        verdicts.select("file_path", "batch_id", "table_name"), "file_path")
    return r.select("batch_id", "table_name", "file_path", "rec_count", "processed",
                    "inserted", "status", ntz_literal(run_ts).alias("logged_at"))
