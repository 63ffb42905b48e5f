"""Converting text fields to their target types, accepting only clean values.

Rules (one per target type):

* an empty field is null and always converts;
* STRING keeps the text exactly;
* BIGINT, INT: optional white space (characters up to U+0020) around an
  optional sign and decimal digits, and the value must fit the type;
* DECIMAL(p,s): the same with an optional point, at most ``s`` decimals and
  ``p - s`` integer digits, no exponent, grouping or currency sign;
* TIMESTAMP_NTZ: the lenient date reading must succeed;
* DATE: likewise, keeping the day.

The value is null both for an empty field and for one that does not convert;
:func:`converts` tells the two apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.dates import lenient_timestamp

_WS = r"[\x00-\x20]*"
_INT_RE = rf"^{_WS}[+-]?[0-9]+{_WS}\z"
_DECIMAL_TYPE = re.compile(r"^DECIMAL\((\d+)\s*,\s*(\d+)\)$", re.IGNORECASE)
_INTEGRAL = {"BIGINT": "bigint", "LONG": "bigint", "INT": "int", "INTEGER": "int",
             "SMALLINT": "smallint", "TINYINT": "tinyint"}


def _kind(data_type: str) -> tuple[str, tuple[int, int] | None]:
    t = data_type.strip().upper()
    if t == "STRING":
        return "string", None
    if t in _INTEGRAL:
        return "integral", None
    m = _DECIMAL_TYPE.match(t)
    if m:
        return "decimal", (int(m.group(1)), int(m.group(2)))
    if t in ("TIMESTAMP_NTZ", "DATE"):
        return "datetime", None
    raise ValueError(f"unsupported target type {data_type!r}")


def is_datetime(data_type: str) -> bool:
    return _kind(data_type)[0] == "datetime"


def is_text(data_type: str) -> bool:
    return _kind(data_type)[0] == "string"


def spark_type(data_type: str) -> str:
    return data_type.strip().lower()


def typed(text: Column, data_type: str) -> Column:
    """The typed value, null when ``text`` is empty or not convertible."""
    kind, ps = _kind(data_type)
    t = spark_type(data_type)
    if kind == "string":
        return F.when(text != "", text)
    if kind == "integral":
        return F.when(text.rlike(_INT_RE), text.try_cast(t))
    if kind == "decimal":
        p, s = ps
        shape = rf"^{_WS}[+-]?(?=\.?[0-9])[0-9]{{0,{p - s}}}(?:\.[0-9]{{0,{s}}})?{_WS}\z"
        return F.when(text.rlike(shape), text.try_cast(f"decimal({p},{s})"))
    return F.when(text != "", lenient_timestamp(text)).cast(t)


def converts(text: Column, value: Column) -> Column:
    """True when ``text`` is empty/null or its typed ``value`` is not null."""
    return text.isNull() | (text == "") | value.isNotNull()


def convert(text: Column, data_type: str) -> tuple[Column, Column]:
    """``(value, ok)`` in one expression; for single use, as both hold the conversion."""
    value = typed(text, data_type)
    return value, converts(text, value)
