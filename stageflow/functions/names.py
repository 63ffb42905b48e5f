"""Column expressions over extract file names.

Extract files are named ``<TABLE>_<data yyyyMMdd>_<extract yyyyMMdd>_<HHmmss>.EXT``.
Routing uses a loose rule (three trailing groups of 6 to 8 digits, so a table
name may itself end in digits); validation uses the strict rule (8, 8 and 6
digits, and real calendar values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loose routing rule: the longest prefix followed by exactly three groups of
# '_' and 6 to 8 digits, then '.EXT' (case-sensitive). The greedy prefix makes
# the first of four digit groups part of the table name.
ROUTING_PATTERN = r"^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT\z"
# Strict naming convention checked before a load.
STRICT_PATTERN = r"^.+_[0-9]{8}_[0-9]{8}_[0-9]{6}\.EXT\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """Text of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_ext(base: Column) -> Column:
    """True when the base name ends in '.EXT' (case-sensitive)."""
    return base.endswith(".EXT")


def name_table(base: Column) -> Column:
    """The table a file routes to, or null when the name has no table part.

    One regex evaluation: a failed match extracts '' (a table part is never empty).
    """
    return F.nullif(F.regexp_extract(base, ROUTING_PATTERN, 1), F.lit(""))


def _group(base: Column, k: int) -> Column:
    return F.nullif(F.regexp_extract(base, ROUTING_PATTERN, k), F.lit(""))


def _int(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).cast("int")


def _date_of(g: Column) -> Column:
    """A yyyyMMdd group as a DATE, null when the length or the day is wrong."""
    ts = F.try_make_timestamp_ntz(_int(g, 1, 4), _int(g, 5, 2), _int(g, 7, 2),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.length(g) == 8, ts.cast("date"))


def _time_ok(g: Column) -> Column:
    return ((F.length(g) == 6) & (_int(g, 1, 2) <= 23) & (_int(g, 3, 2) <= 59)
            & (_int(g, 5, 2) <= 59))


def data_date(base: Column) -> Column:
    """Data date: the first of the three digit groups."""
    return _date_of(_group(base, 2))


def extract_date(base: Column) -> Column:
    """Extract date: the second digit group."""
    return _date_of(_group(base, 3))


def extract_ts(base: Column) -> Column:
    """Extract time: the second group as yyyyMMdd with the third as HHmmss."""
    d, t = _group(base, 3), _group(base, 4)
    ts = F.try_make_timestamp_ntz(_int(d, 1, 4), _int(d, 5, 2), _int(d, 7, 2),
                                  _int(t, 1, 2), _int(t, 3, 2), _int(t, 5, 2))
    # make_timestamp rolls second 60 over into the next minute, so ranges are checked first.
    return F.when((F.length(d) == 8) & _time_ok(t), ts)


def name_pattern_ok(base: Column) -> Column:
    return base.rlike(STRICT_PATTERN)


def valid_name(base: Column) -> Column:
    """Strict pattern and real calendar values for both dates and the time."""
    return F.coalesce(name_pattern_ok(base) & data_date(base).isNotNull()
                      & extract_ts(base).isNotNull(), F.lit(False))


def name_reason(base: Column) -> Column:
    """Null for a valid name, 'pattern' or 'calendar' otherwise."""
    return (F.when(~name_pattern_ok(base), F.lit("pattern"))
            .when(~valid_name(base), F.lit("calendar")))
