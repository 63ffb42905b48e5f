"""Control state of earlier loads: the checksum ledger and the load history.

All questions here are "latest row per key" questions. They are answered with
one aggregation each, taking the ``max``/``min`` of a struct whose first fields
are the ordering keys, so map-side partial aggregation applies and no key's
rows are ever sorted or collected together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAR = 1 << 62


def _neg_micros(ts: Column) -> Column:
    """Negated microseconds of a TIMESTAMP_NTZ; null (unknown time) sorts as oldest."""
    return F.coalesce(-F.unix_micros(ts.cast("timestamp")), F.lit(_FAR))


def batch_status(history: DataFrame) -> DataFrame:
    """Per batch: files, files whose latest verdict is a problem, closed, last log time.

    A file's latest verdict has the greatest ``logged_at``; on a tie a problem
    wins. Exact repeated rows count once.
    """
    h = history.dropDuplicates()
    latest = h.groupBy("batch_id", "file_path").agg(
        F.max(F.struct(F.col("logged_at"), (F.col("status") == "problem").alias("problem")))
        .alias("latest"), F.max("logged_at").alias("last_logged"))
    return (latest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("latest.problem")).alias("n_problems"),
        F.max("last_logged").alias("last_logged"))
        .withColumn("closed", F.col("n_problems") == 0)
        .select("batch_id", "n_files", "n_problems", "closed", "last_logged"))


def open_batch_id(history: DataFrame) -> str | None:
    """Id of the newest batch when it is still open, else None.

    The newest batch is the one with the greatest last verdict time (ties: the
    greatest id). Only this one row reaches the driver.
    """
    row = (batch_status(history).orderBy(F.desc("last_logged"), F.desc("batch_id"))
           .select("batch_id", "closed").first())
    if row is None or row.closed:
        return None
    return row.batch_id


def file_retry_history(history: DataFrame) -> DataFrame:
    """Files with verdicts in two or more batches, first and last status, last table."""
    h = history.dropDuplicates()
    is_problem = (F.col("status") == "problem").alias("p")
    order = F.struct(F.col("logged_at").alias("t"), is_problem, F.col("status").alias("s"))
    named = F.when(F.col("table_name").isNotNull(),
                   F.struct(F.col("logged_at").alias("t"), F.col("table_name").alias("n")))
    out = h.groupBy("file_path").agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.min(order).alias("first"), F.max(order).alias("last"),
        F.max(named).alias("named"))
    return (out.filter(F.col("n_batches") >= 2)
            .select("file_path", "n_batches", F.col("first.s").alias("first_status"),
                    F.col("last.s").alias("last_status"),
                    (F.col("last.s") == "ok").alias("ended_ok"),
                    F.col("named.n").alias("table_name")))


def _state_rank() -> Column:
    """Tie order of ledger states: loaded, failed, rejected, duplicate."""
    s = F.col("state")
    return (F.when(s == "loaded", 0).when(s == "failed", 1).when(s == "rejected", 2)
            .when(s == "duplicate", 3).otherwise(4))


def ledger_current_state(ledger: DataFrame) -> DataFrame:
    """Current state per checksum from its latest recorded outcome ('legacy' if none)."""
    best = F.when(F.col("state").isNotNull(), F.struct(
        _neg_micros(F.col("recorded_at")).alias("a"), _state_rank().alias("b"),
        F.col("file_path").alias("c"), F.col("batch_id").alias("d"),
        F.col("state").alias("e")))
    out = ledger.groupBy("md5").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(best).alias("best"),
        F.min("file_path").alias("first_path"),
        F.max(F.coalesce(F.col("state") == "loaded", F.lit(False))).alias("seen"))
    has = F.col("best").isNotNull()
    return out.select(
        "md5", "n_rows",
        F.when(has, F.col("best.e")).otherwise(F.lit("legacy")).alias("state"),
        F.when(has, F.col("best.c")).otherwise(F.col("first_path")).alias("file_path"),
        F.when(has, F.col("best.d")).alias("batch_id"),
        "seen")


def reload_candidates(gate: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose content failed or was rejected before and never loaded."""
    loaded = ledger.filter(F.col("state") == "loaded").select("md5").distinct()
    bad = ledger.filter(F.col("state").isin("failed", "rejected"))
    last = bad.groupBy("md5").agg(F.max(F.struct(
        F.coalesce(F.unix_micros(F.col("recorded_at").cast("timestamp")),
                   F.lit(-_FAR)).alias("t"),
        (F.col("state") == "failed").alias("f"), F.col("state").alias("s"),
        F.col("batch_id").alias("b"), F.col("file_path").alias("p"))).alias("last"))
    last = last.join(loaded, "md5", "left_anti")
    return gate.select("file_path", "md5").join(last, "md5").select(
        "file_path", "md5", F.col("last.s").alias("last_state"),
        F.col("last.b").alias("last_batch_id"), F.col("last.p").alias("earlier_path"))
