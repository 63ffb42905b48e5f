"""Column expressions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from stageflow.functions import dates, names
from stageflow.functions.convert import convert
from stageflow.functions.fields import field_count, split_fields, token_count

LENIENT_CASES = [
    ("02/22/2014 13:45:10", "02/22/2014 13:45:10", True),
    ("02/22/2014 13:45", "02/22/2014 13:45:00", True),
    ("02/22/2014 13", "02/22/2014 13:00:00", True),
    ("02/22/2014", "02/22/2014 00:00:00", True),
    ("2/3/2014 4:05", "02/03/2014 04:05:00", False),
    ("02/22/2014 13:45:10.123", "02/22/2014 13:45:10", False),
    ("02/22/2014 01:45:10 PM", "02/22/2014 01:45:10", False),
    ("02/30/2014", "03/02/2014 00:00:00", False),
    ("13/01/2014", "01/01/2015 00:00:00", False),
    ("02/22/2014 24:00:00", "02/23/2014 00:00:00", False),
    ("02/22/14", "02/22/0014 00:00:00", False),
    (" 02/22/2014", "02/22/2014 00:00:00", False),
    ("02/22/2014 junk", "02/22/2014 00:00:00", False),
    ("02/22/2014  13:45", "02/22/2014 13:45:00", False),
    ("2014-02-22", "2014-02-22", False),
    ("   ", "   ", False),
    ("N/A", "N/A", False),
    ("02/22/2014\r", "02/22/2014 00:00:00", False),
]


def test_plain_dates_read_at_once_equal_the_lenient_reading(spark):
    texts = [raw for raw, _, _ in LENIENT_CASES] + [
        "02/29/2024 23:59:59", "02/29/2023", "01/01/0000", "01/01/0001 00", "12/31/9999 24", "00/10/2020",
        "10/05/1582 01:02", "02/22/2014\n", "02/22/2014 1:02", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", dates.plain_timestamp(F.col("s")).alias("plain"), dates.lenient_timestamp(F.col("s")).alias("ts"))
    plain = {r.s: r.plain for r in df.collect() if r.plain is not None}
    assert set(plain) == {"02/22/2014 13:45:10", "02/22/2014 13:45", "02/22/2014 13", "02/22/2014",
                          "02/29/2024 23:59:59", "01/01/0001 00", "10/05/1582 01:02"}
    assert plain == {r.s: r.ts for r in df.collect() if r.s in plain}
    assert plain["02/22/2014 13"] == dt.datetime(2014, 2, 22, 13)


def test_lenient_and_strict_dates(spark):
    rows = [(raw,) for raw, _, _ in LENIENT_CASES] + [(None,)]
    df = spark.createDataFrame(rows, "raw string")
    got = df.select("raw", dates.lenient_normalize(F.col("raw")).alias("lenient"),
                    dates.strict_timestamp(F.col("raw")).isNotNull().alias("strict"),
                    dates.strict_normalize(F.col("raw")).alias("strict_text")).collect()
    by_raw = {r.raw: r for r in got}
    for raw, lenient, strict in LENIENT_CASES:
        assert by_raw[raw].lenient == lenient, raw
        assert by_raw[raw].strict == strict, raw
        assert by_raw[raw].strict_text == (lenient if strict else raw), raw
    assert by_raw[None].lenient is None


def test_field_and_token_counts(spark):
    rows = [("a\tb\tc",), ("a\t\tc",), ("a\tb\t",), ("",), ("\t",), ("x",)]
    df = spark.createDataFrame(rows, "value string")
    got = {r.value: (r.f, r.t) for r in df.select(
        "value", field_count(F.col("value")).alias("f"),
        token_count(F.col("value")).alias("t")).collect()}
    assert got == {"a\tb\tc": (3, 3), "a\t\tc": (3, 2), "a\tb\t": (3, 2), "": (0, 0),
                   "\t": (2, 0), "x": (1, 1)}
    with pytest.raises(ValueError):
        token_count(F.col("value"), "")


def test_split_fields_missing_and_extra(spark):
    df = spark.createDataFrame([("a\tb",), ("",), ("a\tb\tc\td",)], "value string")
    got = df.select(*[f.alias(f"f{i}") for i, f in enumerate(split_fields(F.col("value"), 3))]) \
        .collect()
    assert [tuple(r) for r in got] == [("a", "b", None), (None, None, None), ("a", "b", "c")]


def test_file_names(spark):
    rows = [("/l/a/ITEM_20230222_20230225_031527.EXT",),
            ("/l/ITEM_NOTE_20250231_20250313_055502.EXT",),
            ("/l/SERVICE_ORDER_202503_20250313_115832.EXT",),
            ("/l/T_1_20250101_20250102_20250103_123456.EXT",),
            ("/l/X_20250101_20250102_246000.EXT",),
            ("/l/ITEM_20230222_20230225_031527.ext",),
            ("/l/ITEM_20230222_20230225_031527.EXT.partial",)]
    df = spark.createDataFrame(rows, "p string")
    b = names.base_name(F.col("p"))
    got = df.select("p", names.name_table(b).alias("t"), names.data_date(b).cast("string")
                    .alias("d"), names.extract_ts(b).cast("string").alias("ts"),
                    names.valid_name(b).alias("ok"), names.name_reason(b).alias("why")).collect()
    g = {r.p.rsplit("/", 1)[1]: r for r in got}
    assert g["ITEM_20230222_20230225_031527.EXT"].t == "ITEM"
    assert g["ITEM_20230222_20230225_031527.EXT"].d == "2023-02-22"
    assert g["ITEM_20230222_20230225_031527.EXT"].ts == "2023-02-25 03:15:27"
    assert g["ITEM_20230222_20230225_031527.EXT"].ok is True
    assert g["ITEM_NOTE_20250231_20250313_055502.EXT"].d is None
    assert g["ITEM_NOTE_20250231_20250313_055502.EXT"].why == "calendar"
    assert g["SERVICE_ORDER_202503_20250313_115832.EXT"].t == "SERVICE_ORDER"
    assert g["SERVICE_ORDER_202503_20250313_115832.EXT"].why == "pattern"
    assert g["T_1_20250101_20250102_20250103_123456.EXT"].t == "T_1_20250101"
    assert g["X_20250101_20250102_246000.EXT"].why == "calendar"
    assert g["ITEM_20230222_20230225_031527.ext"].t is None
    assert g["ITEM_20230222_20230225_031527.EXT.partial"].t is None


CONVERT_CASES = [
    ("BIGINT", " 42 ", 42, True), ("BIGINT", "+7", 7, True), ("BIGINT", "12a", None, False),
    ("BIGINT", "", None, True), ("INT", "3000000000", None, False), ("INT", "-5", -5, True),
    ("DECIMAL(12,2)", "12.50", 12.5, True), ("DECIMAL(12,2)", "12,50", None, False),
    ("DECIMAL(12,2)", "$4.00", None, False), ("DECIMAL(12,2)", "9e999", None, False),
    ("DECIMAL(12,2)", "1.234", None, False), ("DECIMAL(12,2)", "12345678901.0", None, False),
    ("DECIMAL(12,2)", ".5", 0.5, True), ("DECIMAL(12,2)", ".", None, False),
    ("STRING", "  x\r", "  x\r", True), ("TIMESTAMP_NTZ", "2/3/2025 4:05", "2025-02-03 04:05:00",
                                          True),
    ("TIMESTAMP_NTZ", "N/A", None, False), ("TIMESTAMP_NTZ", "", None, True),
]


@pytest.mark.parametrize("data_type,text,value,ok", CONVERT_CASES)
def test_convert(spark, data_type, text, value, ok):
    df = spark.createDataFrame([(text,)], "t string")
    v, flag = convert(F.col("t"), data_type)
    r = df.select(v.cast("string").alias("v"), flag.alias("ok")).first()
    assert r.ok is ok
    if value is None:
        assert r.v is None
    elif isinstance(value, float):
        assert float(r.v) == value
    else:
        assert r.v == str(value)


def test_readings_are_judged_by_their_year_and_value(spark):
    from stageflow.functions.dates import normalize_dates
    df = spark.createDataFrame([("01/01/2025 00:1500000000",), ("01/01/2025 00:5500000000",)], "a string")
    far, beyond = [r.a for r in normalize_dates(df, ["a"]).collect()]
    assert far == (dt.datetime(2025, 1, 1) + dt.timedelta(minutes=1_500_000_000)).strftime("%m/%d/%Y %H:%M:%S")
    assert beyond == "01/01/2025 00:5500000000"
    for lead in ("\x00", "\x01", "\x00\x01 ", " "):
        value, ok = convert(F.lit(f"{lead}42"), "BIGINT")
        assert tuple(spark.range(1).select(value, ok).first()) == (42, True)
