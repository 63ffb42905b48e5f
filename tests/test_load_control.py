"""Strict loads, withdrawals and sorted writes on a small landing area made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from stageflow.jobs import landing
from stageflow.plans import staging_load as sl
from stageflow.plans.withdrawal import withdraw_data_date
from stageflow.sources.sorted_files import write_sorted
from tests.test_operators import _landing, _outcomes

RUN_TS = dt.datetime(2014, 3, 2, 6)
HOUR = dt.timedelta(hours=1)
BAD = "/landing/in/ITEM_202302_20230225_031527.EXT"


def _rows(spark, target, table):
    return sorted((r[0], r[1] or "") for r in sl.read_staging(spark, target, table).collect())


def test_a_bad_name_stops_its_table_alone(spark, tmp_dir):
    inputs = _landing(spark)
    res = sl.staging_load_batch(spark, inputs, RUN_TS, tmp_dir, strict=True)
    assert {tuple(r) for r in sl.table_report(res).collect()} == {
        ("ABSENT", "no_files", 0, None, 0), ("ITEM", "failed", 5, BAD, 0), ("ITEM_NOTE", "loaded", 1, None, 1)}
    assert _outcomes(res)["ITEM_20230222_20230225_031527.EXT"] == ("held", 2, None, None)
    ledger = spark.read.parquet(f"{tmp_dir}/{sl.LEDGER_DIR}")
    assert [r.file_path.rsplit("/", 1)[-1] for r in ledger.where("state = 'loaded'").collect()] == [
        "ITEM_NOTE_20230222_20230225_031527.EXT"]
    # Without the bad file the table's other files load, wrong widths and values handled as usual.
    mended = dataclasses.replace(inputs, files=inputs.files.filter(F.col("file_path") != BAD),
                                 lines=inputs.lines.filter(F.col("file_path") != BAD))
    again = sl.staging_load_batch(spark, mended, RUN_TS + HOUR, tmp_dir, strict=True)
    assert {tuple(r) for r in sl.table_report(again).collect()} == {
        ("ABSENT", "no_files", 0, None, 0), ("ITEM", "loaded", 4, None, 3), ("ITEM_NOTE", "loaded", 1, None, 0)}
    assert [i for i, _ in _rows(spark, tmp_dir, "ITEM")] == [1, 2, 6]


def test_a_bad_name_with_loaded_content_stops_nothing(spark, tmp_dir):
    inputs = _landing(spark)
    first = sl.staging_load_batch(spark, inputs, RUN_TS, None)
    known = first.gate.filter(F.col("file_path") == BAD).select(
        "md5", F.lit("/old").alias("file_path"), F.lit("b").alias("batch_id"), F.lit("loaded").alias("state"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"))
    res = sl.staging_load_batch(spark, dataclasses.replace(inputs, ledger=known), RUN_TS, None, strict=True)
    assert {r.table_name: r.status for r in sl.table_report(res).collect()}["ITEM"] == "loaded"


def test_withdrawn_files_leave_and_load_again(spark, tmp_dir):
    inputs, tables = _landing(spark), ["ITEM", "ITEM_NOTE", "ABSENT"]
    sl.staging_load_batch(spark, inputs, RUN_TS, tmp_dir)
    before = {t: _rows(spark, tmp_dir, t) for t in tables[:2]}
    day = dt.date(2023, 2, 22)
    assert [tuple(r) for r in withdraw_data_date(spark, tmp_dir, tables, day).collect()] == [
        ("ABSENT", 0, 0, 0), ("ITEM", 1, 2, 1), ("ITEM_NOTE", 1, 1, 0)]
    assert [i for i, _ in _rows(spark, tmp_dir, "ITEM")] == [6] and _rows(spark, tmp_dir, "ITEM_NOTE") == []
    assert [tuple(r) for r in withdraw_data_date(spark, tmp_dir, tables, day).collect()] == [
        ("ABSENT", 0, 0, 0), ("ITEM", 0, 0, 1), ("ITEM_NOTE", 0, 0, 0)]
    sl.staging_load_batch(spark, inputs, RUN_TS + HOUR, tmp_dir)
    assert {t: _rows(spark, tmp_dir, t) for t in tables[:2]} == before


def test_sorted_files_hold_one_exact_partition_each(spark, tmp_dir):
    kinds = ["voice", "VOICE", "", None, "a/b=c", "7"]
    rows = spark.range(3000).select(
        F.element_at(F.array(*[F.lit(k) for k in kinds]), (F.col("id") % 6 + 1).cast("int")).alias("kind"),
        F.when(F.col("id") % 7 > 0, F.date_add(F.lit(dt.date(2025, 3, 1)), (F.col("id") % 2).cast("int")))
        .alias("day"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.hash("id"), F.lit(50))).alias("who"), (F.col("id") % 900).alias("n"))
    want = sorted(map(repr, rows.collect()))
    for _ in range(2):
        back = write_sorted(rows, tmp_dir, "b1", ("day", "kind"), ("who", "n"))
        assert sorted(map(repr, back.collect())) == want and back.dtypes == rows.dtypes
    files = {}
    stored = spark.read.parquet(f"{tmp_dir}/batch=b1")
    for r in stored.select("*", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect():
        files.setdefault(r.file_path, []).append(r)
    for held in files.values():
        assert len({(r.day, r.kind) for r in held}) == 1
        order = [(r.who is not None, r.who or 0, r.n) for r in held]
        assert order == sorted(order)
    # A smaller batch under the same id leaves nothing of the larger one; an empty one can be read too.
    assert write_sorted(rows.where("kind = 'voice'"), tmp_dir, "b1", ("day", "kind"), ("who",)).count() == 500
    assert write_sorted(rows.limit(0), tmp_dir, "b1", ("day", "kind"), ("who",)).count() == 0


def test_sorted_usage_counts_match_the_staged_rows(spark, sf0001):
    got = {tuple(r) for r in landing.sorted_bulk_write(spark, sf0001).collect()}
    staged = landing.staged_usage_events(spark, sf0001).groupBy("data_date", "event_type").agg(
        F.count("*"), F.min("subscriber_id"), F.max("subscriber_id"))
    assert got == {tuple(r) for r in staged.collect()} and got
