"""Replay-safe state for ``foreachBatch`` streams.

Every micro-batch writes its output and state under ``<root>/<name>/epoch=<id>``
with dynamic partition overwrite, so a micro-batch replayed after a failure
replaces what its first attempt wrote. Readers of earlier state exclude the
current epoch. Progress itself lives in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class EpochStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(self.path(name)))

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows written so far (only epochs before ``before`` when given)."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        if before is not None:
            df = df.filter(F.col("epoch") < before)
        return df

    def result(self, name: str, schema: str) -> DataFrame:
        """Rows written so far; none, with ``schema``, before the first micro-batch."""
        df = self.read(name)
        return self.spark.createDataFrame([], schema) if df is None else df


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed micro-batch.
    """
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def arrivals_stream(spark: SparkSession, folder: str, schema: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Arrival records (Parquet files dropped into ``folder``) as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
