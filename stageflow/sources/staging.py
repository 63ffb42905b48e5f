"""Sinks for staging rows: partitioned Parquet folders and relational tables over JDBC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.sources.tables import TableSpec


def write_partitioned_staging(spark: SparkSession, converted: dict[str, DataFrame],
                              specs: dict[str, TableSpec], batch_id: str,
                              run_ts: _dt.datetime, out_dir: str) -> DataFrame:
    """Write each table's accepted rows under ``out_dir/table_name=<T>/data_date=<d>/``.

    ``converted`` holds each table's converted lines from a staging load. Rows
    are clustered by data date before the write so each task writes few files,
    with large days split over several tasks; a third folder level,
    ``load_batch``, with dynamic partition overwrite makes a rerun of the same batch replace its rows while other batches' rows
    for the same day stay. Returns rows per table and day read back from what
    was written.
    """
    from stageflow.plans.staging_load import accepted_rows
    counts = []
    for t in sorted(converted):
        rows = accepted_rows(converted[t], specs[t], batch_id, "stageflow", "LANDING", run_ts)
        (rows.withColumn("load_batch", F.concat(F.lit("b"), F.col("etl_batch_id")))
         .hint("rebalance", "data_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("data_date", "load_batch")
         .parquet(f"{out_dir}/table_name={t}"))
        back = (spark.read.parquet(f"{out_dir}/table_name={t}")
                .filter(F.col("etl_batch_id") == batch_id)
                .groupBy("data_date").agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(t).alias("table_name"), "data_date", "rows_written"))
        counts.append(back)
    if not counts:
        return spark.createDataFrame([], "table_name string, data_date date, rows_written bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int | None = None) -> None:
    """Append ``df`` to a database table from parallel tasks.

    A task that is retried may append its rows twice; reconcile by counting
    the batch back with :func:`count_jdbc_batch`.
    """
    props = dict(properties or {})
    if num_partitions:
        df = df.repartition(num_partitions)
        props.setdefault("numPartitions", str(num_partitions))
    df.write.jdbc(url, table, mode="append", properties=props)


def count_jdbc_batch(spark: SparkSession, url: str, table: str, batch_id: str,
                     properties: dict[str, str] | None = None) -> int:
    """Rows of one batch in a database table, counted by the database."""
    safe = batch_id.replace("'", "''")
    query = f"(SELECT COUNT(*) AS n FROM {table} WHERE etl_batch_id = '{safe}') q"
    return int(spark.read.jdbc(url, query, properties=dict(properties or {})).first()[0])
