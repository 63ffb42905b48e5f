"""Migration jobs over the column dictionary in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageflow.plans import migration as mg
from stageflow.sources.tables import Tables


def table_column_lists(spark: SparkSession, data_dir: str, prefix: str = "stg_") -> DataFrame:
    return mg.table_column_lists(Tables(spark, data_dir).catalog_columns, prefix)


def migration_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.migration_column_plan(Tables(spark, data_dir).catalog_columns)
