"""Schema migration of a table family into next-version targets, by column name.

The family is every table of a database whose name starts with a literal
prefix (``stg_``: an underscore is not a wildcard); the target of ``s`` is a
second prefix plus ``s``. Tables are taken in name order; a target holding a
row is skipped; otherwise every source row is inserted with ``INSERT INTO
target (columns) SELECT ...``, so target-only columns take their declared
default (or null) and source values are cast to the target types. A missing
target, or a source column the target lacks, stops the run; earlier copies
stay (each table is committed on its own).

The loop over tables runs on the driver (names and counts only); every copy is
one distributed insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAN_SCHEMA = "table_name string, action string, rows_inserted bigint"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_column_lists(catalog: DataFrame, prefix: str = "stg_") -> DataFrame:
    """Per family table: its column names comma-joined in ordinal order, and their count."""
    fam = catalog.filter(F.col("table_name").startswith(prefix))
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "column_name")))
    return (fam.groupBy("table_name")
            .agg(F.array_join(F.transform(ordered, lambda x: x["column_name"]), ",")
                 .alias("column_list"), F.count(F.lit(1)).cast("int").alias("n_columns")))


def migration_column_plan(catalog: DataFrame, source_prefix: str = "stg_",
                          target_prefix: str = "v2_") -> DataFrame:
    """How each column of each family table will be filled in its target."""
    src = (catalog.filter(F.col("table_name").startswith(source_prefix))
           .select("table_name", "column_name", F.col("data_type").alias("source_type")))
    tgt = catalog.select(F.col("table_name").alias("target_table"), "column_name",
                         F.col("data_type").alias("target_type"), "default_expr")
    targets = catalog.select(F.col("table_name").alias("target_table")).distinct()
    fam = (src.select("table_name").distinct()
           .withColumn("target_table", F.concat(F.lit(target_prefix), F.col("table_name")))
           .join(targets.withColumn("has_target", F.lit(True)), "target_table", "left"))
    with_t = fam.filter(F.col("has_target").isNotNull())
    both = (with_t.join(src, "table_name").select("table_name", "target_table", "column_name",
                                                   "source_type")
            .join(tgt, ["target_table", "column_name"], "full_outer"))
    both = both.join(with_t.select(F.col("table_name").alias("fam_table"),
                                   F.col("target_table").alias("tt")),
                     F.col("target_table") == F.col("tt"))
    fill = (F.when(F.col("source_type").isNotNull() & F.col("target_type").isNotNull(),
                   F.lit("copy"))
            .when(F.col("source_type").isNull() & F.col("default_expr").isNotNull(),
                  F.lit("default"))
            .when(F.col("source_type").isNull(), F.lit("null"))
            .otherwise(F.lit("missing")))
    planned = both.select(F.col("fam_table").alias("table_name"), "column_name", "source_type",
                          "target_type", fill.alias("fill"))
    no_target = (fam.filter(F.col("has_target").isNull()).join(src, "table_name")
                 .select("table_name", "column_name", "source_type",
                         F.lit(None).cast("string").alias("target_type"),
                         F.lit("no_target").alias("fill")))
    return planned.unionByName(no_target)


def create_tables(spark: SparkSession, catalog: DataFrame, database: str) -> list[str]:
    """Create (empty) every table of a column dictionary, with declared defaults."""
    rows = catalog.orderBy("table_name", "ordinal").collect()
    tables: dict[str, list] = {}
    for r in rows:
        tables.setdefault(r.table_name, []).append(r)
    for t, cols in tables.items():
        spec = ", ".join(
            f"{_q(c.column_name)} {c.data_type}"
            + (f" DEFAULT {c.default_expr}" if c.default_expr is not None else "")
            for c in cols)
        spark.sql(f"CREATE TABLE {_q(database)}.{_q(t)} ({spec}) USING parquet")
    return sorted(tables)


def copy_by_name(spark: SparkSession, database: str, source: str, target: str) -> int:
    """Insert all rows of ``source`` into ``target`` matching columns by name.

    Target-only columns take their default (or null); a source column the
    target lacks is an error. Returns the number of rows inserted.
    """
    src_cols = spark.table(f"{_q(database)}.{_q(source)}").schema
    tgt_cols = {f.name: f.dataType for f in spark.table(f"{_q(database)}.{_q(target)}").schema}
    missing = [f.name for f in src_cols if f.name not in tgt_cols]
    if missing:
        raise ValueError(f"{target} lacks source columns {missing}")
    n = spark.table(f"{_q(database)}.{_q(source)}").count()
    cols = ", ".join(_q(f.name) for f in src_cols)
    select = ", ".join(f"CAST({_q(f.name)} AS {tgt_cols[f.name].simpleString()}) AS {_q(f.name)}"
                       for f in src_cols)
    spark.sql(f"INSERT INTO {_q(database)}.{_q(target)} ({cols}) "
              f"SELECT {select} FROM {_q(database)}.{_q(source)}")
    return n


def migrate_tables(spark: SparkSession, database: str, source_prefix: str = "stg_",
                   target_prefix: str = "v2_") -> DataFrame:
    """Copy each family table into its target in name order; one outcome row per table."""
    names = sorted(t.name for t in spark.catalog.listTables(database))
    existing = set(names)
    out = []
    for s in (n for n in names if n.startswith(source_prefix)):
        target = target_prefix + s
        if target not in existing:
            out.append((s, "error", 0))
            break
        if not spark.table(f"{_q(database)}.{_q(target)}").isEmpty():
            out.append((s, "skipped", 0))
            continue
        tgt_cols = {f.name for f in spark.table(f"{_q(database)}.{_q(target)}").schema}
        if any(f.name not in tgt_cols for f in spark.table(f"{_q(database)}.{_q(s)}").schema):
            out.append((s, "error", 0))
            break
        out.append((s, "copied", copy_by_name(spark, database, s, target)))
    return spark.createDataFrame(out, PLAN_SCHEMA)
