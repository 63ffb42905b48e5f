"""Reading the landing area and control tables, and the load configuration.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy, so every job's filters and column choices reach the scan.
The configuration tables (``load_list``, ``column_map``, ``catalog_columns``)
are small and fixed in size; only they are brought to the driver, as names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).extract_lines`` is a DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def parse_table_list(load_list: DataFrame) -> DataFrame:
    """``(list_order, table_name, col_count)`` from ``NAME,WIDTH`` lines.

    The name is the text before the first comma (case and spaces kept); the
    width is the text after the last comma, null when it is not an integer. A
    line without a comma is all name.
    """
    line = F.col("list_line")
    has_comma = line.contains(",")
    width_text = F.substring_index(line, ",", -1)
    return load_list.select(
        F.col("line_no").cast("int").alias("list_order"),
        F.substring_index(line, ",", 1).alias("table_name"),
        F.when(has_comma & width_text.rlike(r"^[+-]?[0-9]+\z"),
               width_text.try_cast("int")).alias("col_count"),
    )


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    field_name: str
    column_name: str
    data_type: str
    date_field: bool


@dataclass(frozen=True)
class TableSpec:
    """Target layout of one source table, by field position."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name.lower()}"


def load_specs(column_map: DataFrame) -> dict[str, TableSpec]:
    """Collect the (small, fixed-size) column map into one ``TableSpec`` per table."""
    rows = (column_map.dropDuplicates(["table_name", "position"])
            .select("table_name", "position", "field_name", "column_name", "data_type",
                    "date_field")
            .orderBy("table_name", "position").collect())
    specs: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        specs.setdefault(r.table_name, []).append(
            ColumnSpec(int(r.position), r.field_name, r.column_name, r.data_type,
                       bool(r.date_field)))
    return {t: TableSpec(t, tuple(cols)) for t, cols in specs.items()}


def listed_widths(load_list: DataFrame) -> dict[str, int | None]:
    """Table name to listed width, from the (small, fixed-size) load list."""
    rows = parse_table_list(load_list).collect()
    out: dict[str, int | None] = {}
    for r in sorted(rows, key=lambda r: r.list_order):
        out.setdefault(r.table_name, r.col_count)
    return out


def lookup(mapping: dict, key) -> "F.Column":
    """A map-literal lookup for a small driver-side dictionary."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[key]
