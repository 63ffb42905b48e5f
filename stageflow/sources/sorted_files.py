"""Bulk writes laid out for range reads: chosen partition columns, rows sorted in every file.

Folder names are built from the partition values but never read back as values.
The files keep all columns, so types survive, and null, an empty text, ``voice``
and ``VOICE`` are partitions of their own. A reader that filters on a partition
or sort column skips files and row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDER = "part_"


def write_sorted(rows: DataFrame, out_dir: str, batch_id: str, partition_by: Sequence[str],
                 sort_by: Sequence[str]) -> DataFrame:
    """Write a batch below ``out_dir/batch=<id>/`` and return its rows as read back.

    Writing the same batch again replaces all its rows. A large partition is split
    over several tasks, hence files, each sorted by itself.
    """
    folders = [FOLDER + c for c in partition_by]
    # Never null, so that the writer keeps this order instead of sorting by folder again.
    named = rows.select("*", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null"))
                               .alias(f) for c, f in zip(partition_by, folders)])
    (named.hint("rebalance", *folders).sortWithinPartitions(*folders, *sort_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*folders).parquet(f"{out_dir}/batch={batch_id}"))
    return read_sorted(rows.sparkSession, out_dir, batch_id, rows.schema)


def read_sorted(spark: SparkSession, out_dir: str, batch_id: str, schema: StructType) -> DataFrame:
    """The rows of one batch with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(f"{out_dir}/batch={batch_id}").select(*schema.names)
