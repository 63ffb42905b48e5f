"""Taking a data date back out of the staging tables, so that its files can load again.

Rows leave first, then the ledger changes. A withdrawal that stops in between
is completed by running it again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.plans.staging_load import LEDGER_DIR
from stageflow.session import broadcast_if_small, cut_lineage

WITHDRAWN = "withdrawn"


def _replace_runs(rows: DataFrame, path: str, runs: list[str]) -> None:
    """Make ``rows`` the whole content of these runs' partitions of the table at ``path``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_run").parquet(path))
    # A run without rows has no partition in that write, so its old one is emptied here.
    left = {r.load_run for r in rows.select("load_run").distinct().collect()}
    for run in set(runs) - left:
        rows.drop("load_run").limit(0).write.mode("overwrite").parquet(f"{path}/load_run={run}")


def _rows_staged(spark: SparkSession, path: str) -> int:
    """Rows of a staging table, each file with those of its latest run."""
    per_run = spark.read.schema("load_file string, load_run string").parquet(path).groupBy(
        "load_file", "load_run").count()
    return per_run.groupBy("load_file").agg(F.max_by("count", "load_run").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _remove_files(spark: SparkSession, path: str, files: DataFrame) -> None:
    """Remove the rows of ``files`` (file_path) from a staging table; other runs stay untouched."""
    stored = spark.read.parquet(path)
    gone = broadcast_if_small(files.select(F.col("file_path").alias("load_file")))
    runs = [r.load_run for r in stored.join(gone, "load_file", "left_semi").select("load_run")
            .distinct().collect()]
    if runs:
        kept = stored.filter(F.col("load_run").isin(runs)).join(gone, "load_file", "left_anti")
        _replace_runs(cut_lineage(kept.select(*stored.columns), "kept-rows"), path, runs)


def withdraw_data_date(spark: SparkSession, target_dir: str, tables: list[str], day: _dt.date) -> DataFrame:
    """Withdraw the files of one data date, by their names, from the staging tables of ``tables``.

    Withdrawn are files that loads under ``target_dir`` recorded as loaded or failed.
    Their ledger rows become ``withdrawn``, which lets the same content load again.
    Returns table_name, files_withdrawn, rows_removed and rows_left. Tables that no
    load has written yet show zeros.
    """
    base = names.base_name(F.col("file_path"))
    ledger = spark.read.parquet(f"{target_dir}/{LEDGER_DIR}")
    chosen = F.col("state").isin("loaded", "failed") & (names.data_date(base) == F.lit(day)) \
        & names.name_table(base).isin(tables)
    files = cut_lineage(ledger.filter(chosen).select("file_path", names.name_table(base).alias("table_name"),
                                                     "load_run").distinct(), "withdrawn-files")
    counts = {r.table_name: r.n for r in files.groupBy("table_name").agg(
        F.count_distinct("file_path").alias("n")).collect()}
    written = {r.table_name for r in ledger.filter(F.col("state").isin("loaded", "failed"))
               .select(names.name_table(base).alias("table_name")).distinct().collect()}
    report = []
    for table in sorted(set(tables)):
        path = f"{target_dir}/stg_{table.lower()}"
        before = left = _rows_staged(spark, path) if table in written else 0
        if before and table in counts:
            _remove_files(spark, path, files.filter(F.col("table_name") == table).select("file_path").distinct())
            left = _rows_staged(spark, path)
        report.append((table, counts.get(table, 0), before - left, left))
    runs = [r.load_run for r in files.select("load_run").distinct().collect()]
    if runs:
        state = F.when(F.coalesce(chosen, F.lit(False)), F.lit(WITHDRAWN)).otherwise(F.col("state"))
        _replace_runs(cut_lineage(ledger.filter(F.col("load_run").isin(runs)).withColumn("state", state),
                                  "ledger-rows"), f"{target_dir}/{LEDGER_DIR}", runs)
    return spark.createDataFrame(
        report, "table_name string, files_withdrawn bigint, rows_removed bigint, rows_left bigint")
