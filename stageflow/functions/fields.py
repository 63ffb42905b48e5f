"""Column expressions that count and split delimited fields of raw lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def field_count(value: Column, sep: str = TAB) -> Column:
    """Fields of a line, empty ones included: 0 for an empty line, else separators + 1.

    Counted from lengths, so no array is built for every line.
    """
    if len(sep) != 1:
        raise ValueError("field separator must be one character")
    n_bytes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit(sep), F.lit("")))
    n_seps = n_bytes / len(sep.encode()) if len(sep.encode()) > 1 else n_bytes
    return F.when(value == "", F.lit(0)).otherwise(n_seps + 1).cast("int")


def token_count(value: Column, separators: str = TAB) -> Column:
    """Maximal non-empty runs of characters that are not separators.

    Every character of ``separators`` separates, so empty fields do not count.
    """
    if not separators:
        raise ValueError("separators must not be empty")
    cls = "".join(re.escape(c) if c not in "\t" else "\\t" for c in separators)
    return F.regexp_count(value, F.lit(f"[^{cls}]+")).cast("int")


def split_fields(value: Column, n: int, sep: str = TAB) -> list[Column]:
    """Fields 1..n of a line split at every ``sep``.

    Missing fields are null, extra fields are dropped and an empty line gives
    all nulls. ``F.get`` keeps out-of-range positions null under ANSI mode.
    """
    parts = F.split(value, re.escape(sep), -1)
    return [F.when(value != "", F.get(parts, k)) for k in range(n)]
