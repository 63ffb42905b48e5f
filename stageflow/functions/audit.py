"""Lineage columns added to every staged record."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions import names

# The eight audit columns of a staging table, in table order.
AUDIT_COLUMNS = ("etl_unique_key", "etl_prcs_cd", "etl_insrt_user_id", "etl_src_sys_cd",
                 "etl_batch_id", "etl_insrt_dttm", "extract_dttm", "data_date")


def row_key() -> Column:
    """A random version-4 UUID as 16 bytes, most significant half first."""
    return F.unhex(F.replace(F.uuid(), F.lit("-"), F.lit("")))


def ntz_literal(ts: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock value of ``ts``."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def audit_columns(path: Column, batch_id: str, user_id: str, source_system: str,
                  load_ts: _dt.datetime) -> dict[str, Column]:
    """The audit columns as expressions; dates come from the file's base name."""
    base = names.base_name(path)
    return {
        "etl_unique_key": row_key(),
        "etl_prcs_cd": F.lit("N"),
        "etl_insrt_user_id": F.lit(user_id).cast("string"),
        "etl_src_sys_cd": F.lit(source_system).cast("string"),
        "etl_batch_id": F.lit(batch_id).cast("string"),
        "etl_insrt_dttm": ntz_literal(load_ts),
        "extract_dttm": names.extract_ts(base),
        "data_date": names.data_date(base),
    }


def add_audit_columns(df: DataFrame, batch_id: str, user_id: str, source_system: str,
                      load_ts: _dt.datetime, path_col: str = "file_path") -> DataFrame:
    """Append the eight audit columns to every row of ``df``.

    When ``df`` already carries ``extract_ts`` and ``data_date`` (joined from a
    per-file table) they are used instead of parsing the path on every row.
    """
    cols = audit_columns(F.col(path_col), batch_id, user_id, source_system, load_ts)
    if "extract_ts" in df.columns and "data_date" in df.columns:
        cols["extract_dttm"] = F.col("extract_ts")
        cols["data_date"] = F.col("data_date")
        df = df.withColumnRenamed("data_date", "_file_data_date")
        cols["data_date"] = F.col("_file_data_date")
        return df.withColumns(cols).drop("extract_ts", "_file_data_date")
    return df.withColumns(cols)
