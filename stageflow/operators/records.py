"""From raw extract lines to named text fields and typed records.

Every step is a projection over ``extract_lines`` -- no shuffle from splitting
through conversion -- and all expressions are built from the table's
``TableSpec`` on the driver, so the per-line work stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions import names
from stageflow.functions.convert import is_text, typed
from stageflow.functions.fields import split_fields
from stageflow.session import broadcast_if_small, cut_lineage
from stageflow.sources.tables import TableSpec


def table_of(path: Column) -> Column:
    """Name table of a file path."""
    return names.name_table(names.base_name(path))


def path_tables(lines: DataFrame) -> DataFrame:
    """``(file_path, table_name)`` for every distinct path of ``lines`` with a name table.

    A path repeats on every line of its file, so the name is parsed once per
    file (one pass over the dictionary-encoded path column) and joined back
    instead of matching the pattern on every line. The small result is
    materialised, so the optimizer cannot copy the name check onto the lines.
    """
    paths = lines.select("file_path").distinct()
    named = paths.select("file_path", table_of(F.col("file_path")).alias("table_name"))
    return cut_lineage(named.filter(F.col("table_name").isNotNull()), "path-tables")


def with_table(lines: DataFrame, tables: list[str] | None = None, how: str = "inner"
               ) -> DataFrame:
    """Adds each line's ``table_name``; ``tables`` keeps only those (inner join)."""
    pt = path_tables(lines)
    if tables is not None:
        pt = pt.filter(F.col("table_name").isin(list(tables)))
    return lines.join(broadcast_if_small(pt), "file_path", how)


def lines_of_table(lines: DataFrame, table: str) -> DataFrame:
    """Lines of the files whose name table is ``table``."""
    return with_table(lines, [table]).drop("table_name")


def split_named_fields(lines: DataFrame, spec: TableSpec, by: str = "field_name") -> DataFrame:
    """``file_path, line_no`` and one STRING column per position, named by ``by``.

    ``by`` is ``field_name`` (source names) or ``column_name`` (target names).
    Missing fields are null, extra ones are dropped, an empty line is all null.
    """
    fields = split_fields(F.col("value"), spec.width)
    return lines.select("file_path", "line_no", *[
        f.alias(getattr(c, by)) for f, c in zip(fields, spec.columns)])


FIELDS = "_fields"


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_fields``: the line split at every tab (null for an empty line)."""
    return lines.withColumn(FIELDS, F.when(F.col("value") != "",
                                           F.split(F.col("value"), "\t", -1)))


def _raw(k: int) -> Column:
    return F.get(F.col(FIELDS), k - 1)


def with_conversions(df: DataFrame, spec: TableSpec, prefix: str = "_c",
                     guard: Column | None = None, failing_position: bool = True) -> DataFrame:
    """Adds the typed value of every field (``<prefix>v<k>``) and the first failing
    position (``<prefix>pos``, null when the line converts) to a ``with_fields`` frame.

    ``guard`` limits the work to rows where it holds (others get nulls).
    """
    def guarded(c: Column) -> Column:
        return c if guard is None else F.when(guard, c)

    df = df.withColumns({f"{prefix}v{c.position}": guarded(typed(_raw(c.position), c.data_type))
                         for c in spec.columns})
    if not failing_position:
        return df
    # Every text is a STRING, so only the other types can fail.
    fails = [F.when(F.col(f"{prefix}v{c.position}").isNull() & (_raw(c.position) != ""), F.lit(c.position))
             for c in spec.columns if not is_text(c.data_type)]
    # The smallest position that is not null.
    first = F.least(*fails, F.lit(None), F.lit(None)).cast("int")
    return df.withColumn(f"{prefix}pos", guarded(first))


def name_at(spec: TableSpec, pos: Column) -> Column:
    """Target column name at a 1-based position (null for a null position)."""
    names_ = F.array(*[F.lit(c.column_name) for c in spec.columns])
    return F.when(pos.isNotNull(), F.element_at(names_, pos))


def field_at(pos: Column) -> Column:
    """Raw text of the field at a 1-based position of the current line."""
    return F.get(F.split(F.col("value"), "\t", -1), pos - 1)


def cast_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """``file_path, line_no, accepted, reason`` and the typed columns (null unless accepted)."""
    df = with_conversions(with_fields(lines), spec)
    accepted = F.col("_cpos").isNull()
    return df.select("file_path", "line_no", accepted.alias("accepted"),
                     name_at(spec, F.col("_cpos")).alias("reason"), *[
                         F.when(accepted, F.col(f"_cv{c.position}")).alias(c.column_name)
                         for c in spec.columns])
