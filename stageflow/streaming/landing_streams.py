"""Streams over a landing folder: files (or task attempts) arrive; state lives in tables.

Every stream here is a Structured Streaming query over an arrival source with
``foreachBatch``. Each micro-batch works only on the files it brought (a
semi-join of the line table with the batch's paths) and writes its output and
state per epoch (:class:`stageflow.streaming.epochs.EpochStore`), so

* progress survives stops and restarts through the stream checkpoint,
* a replayed micro-batch replaces its own earlier output,
* a file offered again after a restart is recognised by its path and skipped,
* final results are merges of per-epoch partial results (minimums and sums),
  which do not depend on where micro-batches start and end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.functions.hashing import is_hex_digest, row_hash
from stageflow.operators import files as fo
from stageflow.operators import gate as gt
from stageflow.operators import logs as lg
from stageflow.plans import staging_load as sl
from stageflow.session import broadcast_if_small, cut_lineage
from stageflow.sources.tables import TableSpec
from stageflow.streaming.epochs import EpochStore, run_available

ARRIVAL_SCHEMA = "file_path string, modification_time timestamp_ntz, owner string"
ATTEMPT_SCHEMA = ("job_name string, job_id string, task_type string, attempt_id string, "
                  "url string, html string")


def _new_files(store: EpochStore, batch: DataFrame, epoch: int) -> DataFrame:
    """The batch's files, once each, minus files an earlier epoch already took."""
    files = batch.select("file_path", "modification_time").dropDuplicates(["file_path"])
    seen = store.read("paths", before=epoch)
    if seen is not None:
        files = files.join(seen.select("file_path"), "file_path", "left_anti")
    return files


def _chosen_files(files: DataFrame) -> DataFrame:
    """``files``, materialised: joins would otherwise repeat the checks of file names on every line."""
    return cut_lineage(files, "batch-files")


def _lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(broadcast_if_small(files.select("file_path")), "file_path", "left_semi")


# --- staging ingest -----------------------------------------------------------------------

def ingest_stream(spark: SparkSession, arrivals: DataFrame, lines: DataFrame,
                  widths: dict[str, int | None], specs: dict[str, TableSpec],
                  ledger: DataFrame, state_dir: str, checkpoint: str,
                  run_ts: _dt.datetime, user_id: str = "stageflow",
                  source_system: str = "LANDING") -> None:
    """Load each new extract content once, with the checks of the batch load.

    A candidate is a duplicate when its checksum was loaded before (given
    ledger) or belongs to a non-rejected candidate that arrived earlier, in an
    earlier micro-batch or earlier by (modification_time, file_path) in this one.
    """
    store = EpochStore(spark, state_dir)

    def process(batch: DataFrame, epoch: int) -> None:
        files = fo.with_name_parts(_new_files(store, batch, epoch))
        cand = _chosen_files(files.filter(names.is_ext(F.col("base_name"))
                                          & F.col("name_table").isin(list(widths))))
        batch_lines = _lines_of(lines, cand)
        gate = gt.file_gate(spark, cand.select("file_path", "modification_time"), batch_lines,
                            widths, ledger, order_by=("modification_time", "file_path"))
        # Content of earlier micro-batches counts like that of earlier files in this one:
        # only where the file itself is not rejected.
        own = store.read("ledger", before=epoch)
        if own is not None:
            taken = own.filter(F.col("state") != "rejected").select("md5").distinct()
            gate = gate.join(taken.withColumn("taken", F.lit(True)), "md5", "left").withColumn(
                "verdict", F.when((F.col("verdict") == "fresh") & F.col("taken"), F.lit("duplicate"))
                .otherwise(F.col("verdict"))).drop("taken")
        fresh = gate.filter(F.col("verdict") == "fresh").select("file_path", "table_name",
                                                                "extract_ts", "data_date")
        staged = sl.stage_lines(spark, batch_lines, fresh)
        converted = sl.convert_staged(staged, specs, [r.table_name for r in fresh.select("table_name")
                                                      .distinct().collect()])
        failing = sl.all_lines(converted).filter(F.col("fail_pos").isNotNull())
        counts = sl.conversion_counts(staged, converted, failing)
        outcome = (F.when(F.col("verdict") != "fresh", F.col("verdict"))
                   .when(F.col("inserted") == F.col("processed"), F.lit("loaded"))
                   .otherwise(F.lit("failed")))
        v = gate.join(counts, "file_path", "left").select(
            "file_path", "table_name", outcome.alias("outcome"), "rec_count", "inserted", "md5")
        v = v.cache()
        batch_id = f"stream-{epoch:08d}"
        for t, conv in sorted(converted.items()):
            rows = sl.accepted_rows(conv, specs[t], batch_id, user_id, source_system, run_ts)
            store.write(specs[t].staging_table, rows, epoch)
        store.write("ledger", v.select("md5", "file_path", F.lit(batch_id).alias("batch_id"),
                                       F.col("outcome").alias("state")), epoch)
        store.write("outcomes", v.drop("md5"), epoch)
        store.write("paths", files.select("file_path"), epoch)
        v.unpersist()

    run_available(arrivals, process, checkpoint)


def ingest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    out = EpochStore(spark, state_dir).read("outcomes")
    if out is None:
        return spark.createDataFrame([], "file_path string, table_name string, outcome string, "
                                         "rec_count bigint, inserted bigint")
    return out.select("file_path", "table_name", "outcome", "rec_count",
                      F.when(F.col("outcome").isin("loaded", "failed"), F.col("inserted"))
                      .alias("inserted"))


# --- content de-duplication ------------------------------------------------------------

def file_dedup_stream(spark: SparkSession, arrivals: DataFrame, lines: DataFrame,
                      state_dir: str, checkpoint: str) -> None:
    """Per micro-batch: checksums of the new '.EXT' files, merged per checksum."""
    store = EpochStore(spark, state_dir)

    def process(batch: DataFrame, epoch: int) -> None:
        files = _new_files(store, batch, epoch)
        ext = _chosen_files(files.filter(names.is_ext(names.base_name(F.col("file_path")))))
        batch_lines = _lines_of(lines, ext)
        digests = fo.file_digests(batch_lines)
        partial = (ext.join(digests, "file_path").groupBy("md5").agg(
            F.min(F.struct("modification_time", "file_path")).alias("first"),
            F.count(F.lit(1)).alias("n")))
        store.write("partials", partial, epoch)
        store.write("paths", files.select("file_path"), epoch)

    run_available(arrivals, process, checkpoint)


def file_dedup_result(spark: SparkSession, state_dir: str, ledger: DataFrame) -> DataFrame:
    parts = EpochStore(spark, state_dir).result(
        "partials", "md5 string, first struct<modification_time:timestamp_ntz,file_path:string>, n bigint")
    loaded = ledger.filter(F.col("state") == "loaded").select("md5").distinct()
    return (parts.groupBy("md5").agg(F.min("first").alias("first"),
                                     F.sum("n").alias("n_copies"))
            .join(loaded, "md5", "left_anti")
            .select("md5", F.col("first.file_path").alias("file_path"),
                    F.col("n_copies").cast("bigint")))


# --- snapshot delta against a growing state ---------------------------------------------

def snapshot_delta_stream(spark: SparkSession, arrivals: DataFrame, lines: DataFrame,
                          prior: DataFrame, table: str, state_dir: str, checkpoint: str
                          ) -> None:
    """Lines of ``table``'s arriving files whose digest is new to the growing state.

    The state starts as the table's previous digests (lower-cased, well formed)
    and grows by every line seen; each epoch stores the new lines it found.
    """
    store = EpochStore(spark, state_dir)
    start = (prior.filter((F.col("table_name") == table) & is_hex_digest(F.col("row_hash")))
             .select(F.lower("row_hash").alias("row_hash")).distinct())

    def process(batch: DataFrame, epoch: int) -> None:
        files = _new_files(store, batch, epoch)
        mine = _chosen_files(files.filter(gt.table_of(F.col("file_path")) == table))
        batch_lines = _lines_of(lines, mine).join(broadcast_if_small(mine), "file_path")
        cand = (batch_lines.groupBy("value")
                .agg(F.min(F.struct("modification_time", "file_path")).alias("first"))
                .withColumn("row_hash", row_hash(F.col("value"))))
        cand = cand.join(start, "row_hash", "left_anti")
        earlier = store.read("rows", before=epoch)
        if earlier is not None:
            cand = cand.join(earlier.select("row_hash"), "row_hash", "left_anti")
        store.write("rows", cand.select("row_hash", "value", "first"), epoch)
        store.write("paths", files.select("file_path"), epoch)

    run_available(arrivals, process, checkpoint)


def snapshot_delta_result(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = EpochStore(spark, state_dir).result(
        "rows", "row_hash string, value string, first struct<modification_time:timestamp_ntz,file_path:string>")
    return (rows.groupBy("row_hash").agg(F.first("value").alias("value"),
                                         F.min("first").alias("first"))
            .select("row_hash", "value", F.col("first.file_path").alias("file_path")))


# --- running volumes ---------------------------------------------------------------------

def volume_stream(spark: SparkSession, arrivals: DataFrame, lines: DataFrame,
                  state_dir: str, checkpoint: str) -> None:
    """Per micro-batch: lines per name table and data date of the new valid files."""
    store = EpochStore(spark, state_dir)

    def process(batch: DataFrame, epoch: int) -> None:
        files = _new_files(store, batch, epoch)
        valid = _chosen_files(fo.with_name_parts(files).filter(F.col("valid_name")))
        sizes = fo.file_sizes(_lines_of(lines, valid))
        partial = (valid.join(sizes, "file_path")
                   .groupBy(F.col("name_table").alias("table_name"), "data_date")
                   .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines")))
        store.write("partials", partial, epoch)
        store.write("paths", files.select("file_path"), epoch)

    run_available(arrivals, process, checkpoint)


def volume_result(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = EpochStore(spark, state_dir).result(
        "partials", "table_name string, data_date date, n_files bigint, n_lines bigint")
    return parts.groupBy("table_name", "data_date").agg(
        F.sum("n_files").cast("bigint").alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"))


# --- task logs ------------------------------------------------------------------------------

def log_stream(spark: SparkSession, arrivals: DataFrame, state_dir: str, checkpoint: str,
               log_dir: str) -> None:
    """Keep every job's consolidated log current as attempt records arrive.

    Attempts are stored per epoch with their piece of the log, so each page is
    turned into text once. A micro-batch puts together the logs of the jobs it
    touched from all their stored pieces (repeats count once) and rewrites
    those jobs' files.
    """
    store = EpochStore(spark, state_dir)

    def process(batch: DataFrame, epoch: int) -> None:
        store.write("pieces", lg.attempt_pieces(batch), epoch)
        stored = store.read("pieces", before=epoch + 1)
        if stored is None:  # no attempt with a log so far
            return
        jobs = stored.filter(F.col("epoch") == epoch).select("job_id").distinct()
        mine = stored.join(broadcast_if_small(jobs), "job_id", "left_semi").drop("epoch")
        store.write("logs", lg.consolidate(mine.dropDuplicates()), epoch)
        lg.write_job_logs(store.read("logs").filter(F.col("epoch") == epoch), log_dir)

    run_available(arrivals, process, checkpoint)


def log_result(spark: SparkSession, state_dir: str) -> DataFrame:
    logs = EpochStore(spark, state_dir).result(
        "logs", "job_id string, file_name string, log string, epoch bigint")
    latest = logs.groupBy("job_id").agg(
        F.max(F.struct("epoch", "file_name", "log")).alias("l"))
    return latest.select("job_id", F.col("l.file_name").alias("file_name"),
                         F.col("l.log").alias("log"))
