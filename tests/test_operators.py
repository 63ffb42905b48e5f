"""Operators and jobs on small landing areas built in the tests (all rows made up)."""

from __future__ import annotations

import dataclasses
import datetime as dt
import glob
import hashlib
import os
import re
import time
import uuid

import pytest
from pyspark.sql import functions as F
from stageflow.operators import files as fo
from stageflow.plans import migration as mg
from stageflow.plans import staging_load as sl
from stageflow.session import shared_dir
from stageflow.sources.staging import write_partitioned_staging

LINES = "file_path string, line_no bigint, value string"
FILES = "file_path string, modification_time timestamp_ntz, owner string"
LEDGER = ("md5 string, file_path string, batch_id string, state string, "
          "recorded_at timestamp_ntz")
HISTORY = ("batch_id string, table_name string, file_path string, rec_count bigint, "
           "processed bigint, inserted bigint, status string, logged_at timestamp_ntz")
COLUMN_MAP = ("table_name string, position int, field_name string, column_name string, "
              "data_type string, date_field boolean")


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


# --- snapshot delta -------------------------------------------------------------------

def _snapshot(spark, current, prior):
    path = "/l/SNAP_20230222_20230225_031527.EXT"
    lines = spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(current)], LINES)
    hashes = spark.createDataFrame([("SNAP", h) for h in prior],
                                   "table_name string, row_hash string")
    return lines, hashes


# --- checksums ------------------------------------------------------------------------------

def test_checksums_over_many_batches_match_whole_files(spark):
    rows = [("/l/big.EXT", i, f"row {i} é\r" if i % 7 == 0 else f"row {i}") for i in range(1, 400)]
    rows[200] = ("/l/big.EXT", 201, "one long line " * 50_000)
    rows += [("/l/small.EXT", 1, "\ufeffabc"), ("/l/blank.EXT", 1, "")]
    lines = spark.createDataFrame(rows[::-1], LINES).repartition(3)
    files = spark.createDataFrame([(f"/l/{n}.EXT", None, None)
                                   for n in ("big", "small", "blank", "empty")], FILES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        got = {r.file_path: (r.length, r.md5) for r in fo.file_checksums(files, lines).collect()}
        hot = fo.hot_file_checksum(files, lines).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    big = "".join(v + "\n" for _, _, v in rows[:-2]).encode()
    assert got == {"/l/big.EXT": (len(big), hashlib.md5(big).hexdigest()),
                   "/l/small.EXT": (7, md5("\ufeffabc\n")), "/l/blank.EXT": (1, md5("\n")),
                   "/l/empty.EXT": (0, fo.EMPTY_MD5)}
    assert [tuple(r) for r in hot] == [("/l/big.EXT", 399, *got["/l/big.EXT"])]


# --- reading raw files -----------------------------------------------------------------


# --- the staging load --------------------------------------------------------------------

def _landing(spark):
    root = "/landing/in/"
    files = {
        "ITEM_20230222_20230225_031527.EXT": ["1\ta\t02/22/2014 13", "2\t\t"],
        "ITEM_20230223_20230226_031527.EXT": ["1\ta\t02/22/2014 13", "2\t\t"],
        "ITEM_20230224_20230227_031527.EXT": ["3\tc\t", "4\td", "5\te\t"],
        "ITEM_20230225_20230228_031527.EXT": ["6\tf\t02/25/2014", "7\tg\tjunk"],
        "ITEM_20230226_20230301_031527.EXT": [],
        "ITEM_202302_20230225_031527.EXT": ["8\th\t"],
        "sub/ITEM_NOTE_20230222_20230225_031527.EXT": ['1\t"open quote'],
        "OTHER_20230222_20230225_031527.EXT": ["x"],
        "ITEM_20230222_20230225_031527.ext": ["9\ti\t"],
    }
    t0 = dt.datetime(2014, 3, 1)
    landing = spark.createDataFrame(
        [(root + n, t0 + dt.timedelta(minutes=i), None) for i, n in enumerate(files)], FILES)
    lines = spark.createDataFrame(
        [(root + n, k + 1, v) for n, vs in files.items() for k, v in enumerate(vs)], LINES)
    load_list = spark.createDataFrame([(1, "ITEM,3"), (2, "ITEM_NOTE,2"), (3, "ABSENT,4")],
                                      "line_no int, list_line string")
    column_map = spark.createDataFrame([
        ("ITEM", 1, "ID", "id", "BIGINT", False), ("ITEM", 2, "NM", "name", "STRING", False),
        ("ITEM", 3, "SEEN", "seen", "TIMESTAMP_NTZ", True),
        ("ITEM_NOTE", 1, "ID", "id", "BIGINT", False),
        ("ITEM_NOTE", 2, "NOTE", "note", "STRING", False)], COLUMN_MAP)
    return sl.LoadInputs(landing, lines, load_list, column_map,
                         spark.createDataFrame([], LEDGER), spark.createDataFrame([], HISTORY))


def _outcomes(result):
    return {(r.file_path or r.table_name).rsplit("/", 1)[-1]: (r.outcome, r.rec_count,
                                                               r.processed, r.inserted)
            for r in result.verdicts.collect()}


def test_staging_load_outcomes_and_rerun(spark, tmp_dir):
    inputs = _landing(spark)
    run_ts = dt.datetime(2014, 3, 2, 6, 0, 0)
    res = sl.staging_load_batch(spark, inputs, run_ts, tmp_dir)
    got = _outcomes(res)
    assert got == {
        "ITEM_20230222_20230225_031527.EXT": ("loaded", 2, 2, 2),
        "ITEM_20230223_20230226_031527.EXT": ("duplicate", 2, None, None),
        "ITEM_20230224_20230227_031527.EXT": ("rejected", 3, None, None),
        "ITEM_20230225_20230228_031527.EXT": ("failed", 2, 2, 1),
        "ITEM_202302_20230225_031527.EXT": ("rejected", 1, None, None),
        "ITEM_NOTE_20230222_20230225_031527.EXT": ("loaded", 1, 1, 1),
        "ABSENT": ("no_files", None, None, None),
    }
    assert res.batch_id == "20140302060000"
    item = sl.read_staging(spark, tmp_dir, "ITEM", res.run_id).orderBy("id").collect()
    assert [(r.id, r.name, r.seen) for r in item] == [
        (1, "a", dt.datetime(2014, 2, 22, 13)), (2, None, None), (6, "f", dt.datetime(2014, 2, 25))]
    first = item[0]
    assert first.data_date == dt.date(2023, 2, 22)
    assert first.extract_dttm == dt.datetime(2023, 2, 25, 3, 15, 27)
    assert len(first.etl_unique_key) == 16 and first.etl_prcs_cd == "N"
    note = sl.read_staging(spark, tmp_dir, "ITEM_NOTE", res.run_id).first()
    assert note.note == '"open quote'
    q = spark.read.parquet(os.path.join(tmp_dir, sl.QUARANTINE_DIR)).collect()
    assert [(r.line_no, r.column_name, r.field_value) for r in q] == [(2, "seen", "junk")]
    # A second run reuses the open batch and finds every loaded file a duplicate.
    again = sl.staging_load_batch(spark, inputs, run_ts + dt.timedelta(hours=1), tmp_dir)
    assert again.batch_id == res.batch_id
    second = _outcomes(again)
    assert second["ITEM_20230222_20230225_031527.EXT"][0] == "duplicate"
    assert second["ITEM_NOTE_20230222_20230225_031527.EXT"][0] == "duplicate"
    assert second["ITEM_20230225_20230228_031527.EXT"][0] == "failed"
    # Retried files replace what they staged before, however often they are retried.
    sl.staging_load_batch(spark, inputs, run_ts + dt.timedelta(hours=2), tmp_dir)
    assert sorted(r.id for r in sl.read_staging(spark, tmp_dir, "ITEM").collect()) == [1, 2, 6]
    assert [sl.staged_count(spark, tmp_dir, "ITEM", r).first()[0]
            for r in (res.run_id, again.run_id, "other")] == [3, 1, 0]


def test_text_is_kept_only_of_lines_that_do_not_convert(spark):
    res = sl.staging_load_batch(spark, _landing(spark), dt.datetime(2014, 3, 2), None)
    lines = res.fresh_lines.collect()
    assert {r.fail_pos is None for r in lines} == {True, False}
    assert all((r.value is None) == (r.fail_pos is None) for r in lines)


def test_typed_columns_are_written_to_the_staging_tables_alone(spark, tmp_dir):
    before = set(os.listdir(shared_dir(spark)))
    sl.staging_load_batch(spark, _landing(spark), dt.datetime(2014, 3, 2), tmp_dir)
    made = [f"{shared_dir(spark)}/{n}" for n in set(os.listdir(shared_dir(spark))) - before]
    assert not [f for d in made for f in glob.glob(f"{d}/**/ITEM/*.parquet", recursive=True)]
    assert sl.read_staging(spark, tmp_dir, "ITEM").count() == 3


def test_large_tables_are_staged_in_several_files(spark, tmp_dir):
    inputs = _landing(spark)
    busy = inputs.files.first().file_path
    inputs = dataclasses.replace(inputs, lines=spark.range(60_000).select(
        F.lit(busy).alias("file_path"), (F.col("id") + 1).alias("line_no"),
        F.concat("id", F.lit("\t"), F.md5(F.col("id").cast("string")), F.lit("\t")).alias("value")))
    before = set(glob.glob(f"{shared_dir(spark)}/fresh-lines-*"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        res = sl.staging_load_batch(spark, inputs, dt.datetime(2014, 3, 2), tmp_dir)
        days = write_partitioned_staging(spark, res.converted, sl.load_specs(inputs.column_map),
                                         res.batch_id, dt.datetime(2014, 3, 2), f"{tmp_dir}/by-day")
        assert [r.rows_written for r in days.collect()] == [60_000]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    staged, = set(glob.glob(f"{shared_dir(spark)}/fresh-lines-*")) - before
    assert len(glob.glob(f"{staged}/table_name=ITEM/*.parquet")) > 1
    assert len(glob.glob(f"{tmp_dir}/by-day/table_name=ITEM/*/*/*.parquet")) > 1
    back = spark.read.parquet(f"{tmp_dir}/by-day/table_name=ITEM")
    assert dict(back.dtypes)["etl_batch_id"] == "string"


class _Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["data:ITEM", "quarantine", "ledger"])
def test_staging_load_restart(spark, tmp_dir, stop_at):
    inputs = _landing(spark)
    run_ts = dt.datetime(2014, 3, 2, 6, 0, 0)

    def stop(step):
        if step == stop_at:
            raise _Stop(step)

    with pytest.raises(_Stop):
        sl.staging_load_batch(spark, inputs, run_ts, tmp_dir, on_step=stop)
    res = sl.staging_load_batch(spark, inputs, run_ts, tmp_dir)
    clean = sl.staging_load_batch(spark, inputs, run_ts, os.path.join(tmp_dir, "clean"))
    assert _outcomes(res) == _outcomes(clean)
    assert sl.read_staging(spark, tmp_dir, "ITEM").count() == 3
    ledger = spark.read.parquet(os.path.join(tmp_dir, sl.LEDGER_DIR))
    assert ledger.count() == 6
    assert ledger.filter(F.col("state") == "loaded").count() == 2


# --- migration --------------------------------------------------------------------------

def test_migration_cases(spark, tmp_dir):
    db = f"mig_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/{db}'")
    spark.sql(f"CREATE TABLE {db}.stg_a (a INT, b STRING) USING parquet")
    spark.sql(f"INSERT INTO {db}.stg_a VALUES (1, 'x')")
    spark.sql(f"CREATE TABLE {db}.v2_stg_a (c STRING DEFAULT 'D', b STRING, d INT, a BIGINT) "
              "USING parquet")
    spark.sql(f"CREATE TABLE {db}.stg_b (a INT) USING parquet")
    spark.sql(f"CREATE TABLE {db}.v2_stg_b (a INT) USING parquet")
    spark.sql(f"INSERT INTO {db}.v2_stg_b VALUES (5)")
    # A filled target is skipped even where it lacks a source column.
    spark.sql(f"CREATE TABLE {db}.stg_bb (a INT, gone INT) USING parquet")
    spark.sql(f"CREATE TABLE {db}.v2_stg_bb (a INT) USING parquet")
    spark.sql(f"INSERT INTO {db}.v2_stg_bb VALUES (5)")
    spark.sql(f"CREATE TABLE {db}.stgxc (a INT) USING parquet")
    spark.sql(f"CREATE TABLE {db}.stg_d (a INT) USING parquet")
    got = [tuple(r) for r in mg.migrate_tables(spark, db).collect()]
    assert got == [("stg_a", "copied", 1), ("stg_b", "skipped", 0), ("stg_bb", "skipped", 0),
                   ("stg_d", "error", 0)]
    assert [tuple(r) for r in spark.table(f"{db}.v2_stg_a").collect()] == [("D", "x", None, 1)]
    again = [tuple(r) for r in mg.migrate_tables(spark, db).collect()]
    assert again[0] == ("stg_a", "skipped", 0)
    assert spark.table(f"{db}.v2_stg_a").count() == 1


def test_lines_are_staged_without_a_shuffle(spark):
    # Each input partition writes its own file, in which its lines stay together.
    lines = spark.range(0, 40, 1, 4).selectExpr("'/l/ITEM_1.EXT' AS file_path", "id AS line_no", "'x' AS value")
    fresh = spark.createDataFrame([("/l/ITEM_1.EXT", "ITEM")], "file_path string, table_name string")
    staged = sl.stage_lines(spark, lines, fresh)
    held = staged.groupBy("_metadata.file_name").agg(F.min("line_no"), F.max("line_no"))
    assert sorted(tuple(r)[1:] for r in held.collect()) == [(0, 9), (10, 19), (20, 29), (30, 39)]


def test_file_sizes_aggregate_lines_unsorted(spark):
    rows = [("/a", 1, "x\ty"), ("/a", 2, "x"), ("/a", 3, "x\ty\tz"), ("/b", 5, "é"), ("/c", 4, "q\tr"),
            ("/d", None, "1"), ("/d", 2, "1\t2\t3")]
    sizes = fo.file_sizes(spark.createDataFrame(rows, LINES), F.lit(2))
    assert {tuple(r) for r in sizes.collect()} == {
        ("/a", 3, 12, 1, 3, 2, 1), ("/b", 1, 3, 5, 5, 5, 1), ("/c", 1, 4, 4, 4, None, None),
        ("/d", 2, 8, 2, 2, None, 1)}
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Aggregate)\b", plan)[-1] == "HashAggregate"


def test_staged_lines_of_a_table_lie_in_several_files(spark, monkeypatch):
    # Made-up lines. One file would be read, hence converted, by one task.
    monkeypatch.setattr(sl, "ROWS_PER_FILE", 10)
    lines = spark.range(50).selectExpr("'/l/ITEM_1.EXT' AS file_path", "id AS line_no", "'x' AS value")
    fresh = spark.createDataFrame([("/l/ITEM_1.EXT", "ITEM")], "file_path string, table_name string")
    staged = sl.stage_lines(spark, lines, fresh)
    assert staged.count() == 50 and len(staged.inputFiles()) >= 5
    assert sl.stage_lines(spark, lines, fresh.limit(0)).count() == 0


# --- task logs ------------------------------------------------------------------------------


def test_load_run_summary_counts_match_verdicts(spark, sf0001):
    from stageflow.jobs import landing
    summary = {r.table_name: r for r in landing.load_run_summary(
        spark, sf0001, dt.datetime(2025, 3, 29, 6)).collect()}
    verdicts = landing.staging_load_batch(spark, sf0001, dt.datetime(2025, 3, 29, 6)).collect()
    for t, r in summary.items():
        mine = [v for v in verdicts if v.table_name == t and v.file_path]
        assert r.n_files == len(mine)
        assert r.rows_staged == sum(v.inserted for v in mine if v.outcome in ("loaded", "failed"))
        assert r.rows_quarantined == sum(v.processed - v.inserted for v in mine
                                         if v.outcome in ("loaded", "failed"))
