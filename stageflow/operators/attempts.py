"""Run times of load jobs and of their task attempts.

An attempt_id ends in ``_`` and a number that a retry raises; what stands before it
names the task. Start and end come from the scheduler, and count as missing when one
is missing or the end lies before the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTEMPT_SUFFIX = r"_([0-9]+)\z"


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one TIMESTAMP_NTZ to another, with fractions."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")


def timed(attempts: DataFrame, times: DataFrame) -> DataFrame:
    """Attempts (attempt_id, ...) with task_id, number, started_at, finished_at and run_sec."""
    number = F.regexp_extract("attempt_id", ATTEMPT_SUFFIX, 1).try_cast("decimal(38,0)")
    known = times.where("finished_at >= started_at").select("attempt_id", "started_at", "finished_at")
    return attempts.join(known, "attempt_id", "left").select(
        "*", F.regexp_replace("attempt_id", ATTEMPT_SUFFIX, "").alias("task_id"), number.alias("number"),
        seconds_between(F.col("started_at"), F.col("finished_at")).alias("run_sec"))


def task_retry_delays(attempts: DataFrame, times: DataFrame) -> DataFrame:
    """Per task its run times, and the longest wait from an attempt's end to the next one's start."""
    rows = timed(attempts.select("attempt_id").distinct(), times).where("number IS NOT NULL")
    in_turn = Window.partitionBy("task_id").orderBy("number", "attempt_id")
    wait = seconds_between(F.col("finished_at"), F.lead("started_at").over(in_turn))
    return rows.withColumn("wait", wait).groupBy("task_id").agg(
        F.count("*").alias("n_attempts"), F.sum("run_sec").alias("run_sec"),
        F.max_by("run_sec", F.struct("number", "attempt_id")).alias("final_run_sec"),
        F.max("wait").alias("max_delay_sec"))


def peak_running(rows: DataFrame) -> DataFrame:
    """Per job_id the most attempts that ran at one instant, from started_at until before finished_at."""
    changes = rows.where("run_sec IS NOT NULL").select("job_id", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("change"))))).groupBy("job_id", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("job_id").orderBy("at")
    return changes.withColumn("running", F.sum("change").over(so_far)) \
        .groupBy("job_id").agg(F.max("running").alias("peak_running"))


def load_job_timeline(attempts: DataFrame, times: DataFrame) -> DataFrame:
    """Per job when and how long it ran, the time lost to retried attempts, and how many ran at once."""
    rows = timed(attempts.select("job_id", "attempt_id").distinct(), times)
    last = F.max("number").over(Window.partitionBy("job_id", "task_id"))
    per_job = rows.withColumn("lost", F.when(F.col("number") < last, F.col("run_sec"))).groupBy("job_id").agg(
        F.count("*").alias("n_attempts"), F.count("run_sec").alias("n_timed"),
        F.min("started_at").alias("first_start"), F.max("finished_at").alias("last_finish"),
        F.coalesce(F.sum("run_sec"), F.lit(0.0)).alias("busy_sec"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("retried_sec"))
    names = attempts.groupBy("job_id").agg(F.min("job_name").alias("job_name"))
    return names.join(per_job, "job_id").join(peak_running(rows), "job_id", "left").select(
        "job_id", "job_name", "n_attempts", "n_timed", "first_start", "last_finish",
        seconds_between(F.col("first_start"), F.col("last_finish")).alias("elapsed_sec"),
        "busy_sec", "retried_sec", F.coalesce("peak_running", F.lit(0)).alias("peak_running"))
