"""Streams give the same result however their input falls into micro-batches (rows made up)."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from stageflow.operators import files as fo
from stageflow.sources.tables import ColumnSpec, TableSpec
from stageflow.streaming import landing_streams as ls

SPECS = {"ITEM": TableSpec("ITEM", (ColumnSpec(1, "ID", "id", "BIGINT", False),
                                    ColumnSpec(2, "NAME", "name", "STRING", False)))}
FILES = {
    "/l/ITEM_20250301_20250302_010203.EXT": ["1\ta", "2\tb"],
    "/l/ITEM_202503_20250302_010203.EXT": ["1\ta", "2\tb"],
    "/l/ITEM_20250302_20250303_010203.EXT": ["1\ta", "2\tb"],
    "/l/ITEM_20250303_20250304_010203.EXT": ["3\tc", "x\td"],
    "/l/ITEM_20250304_20250305_010203.EXT": ["4"],
    "/l/ITEM_20250305_20250306_010203.EXT": ["5\te"],
}


def _arrive(spark, folder, first, last):
    for i, path in list(enumerate(FILES))[first:last]:
        spark.createDataFrame([(path, dt.datetime(2025, 3, 10, i), "x")], ls.ARRIVAL_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, per_batch):
    return spark.readStream.schema(ls.ARRIVAL_SCHEMA).option("maxFilesPerTrigger", per_batch) \
        .parquet(folder)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(p, i, v) for p, body in FILES.items()
                                  for i, v in enumerate(body, 1)],
                                 "file_path string, line_no bigint, value string")


@pytest.mark.parametrize("per_batch, stop_after", [(100, 6), (1, 3)])
def test_ingest_outcomes_do_not_depend_on_batches(spark, lines, tmp_dir, per_batch, stop_after):
    loaded = hashlib.md5(b"5\te\n").hexdigest()
    ledger = spark.createDataFrame([(loaded, "loaded")], "md5 string, state string")
    for first, last in ((0, stop_after), (stop_after, 6)):
        _arrive(spark, f"{tmp_dir}/in", first, last)
        ls.ingest_stream(spark, _stream(spark, f"{tmp_dir}/in", per_batch), lines, {"ITEM": 2},
                         SPECS, ledger, f"{tmp_dir}/state", f"{tmp_dir}/progress",
                         dt.datetime(2025, 3, 11))
    got = {r.file_path: (r.outcome, r.rec_count, r.inserted)
           for r in ls.ingest_result(spark, f"{tmp_dir}/state").collect()}
    assert list(map(got.get, FILES)) == [
        ("loaded", 2, 2), ("rejected", 2, None), ("duplicate", 2, None), ("failed", 2, 1),
        ("rejected", 1, None), ("duplicate", 1, None)]
    staged = spark.read.parquet(f"{tmp_dir}/state/{SPECS['ITEM'].staging_table}")
    assert sorted(r.id for r in staged.collect()) == [1, 2, 3]


def test_first_copies_and_new_lines_over_several_batches(spark, lines, tmp_dir):
    _arrive(spark, f"{tmp_dir}/in", 0, 6)
    no_ledger = spark.createDataFrame([], "md5 string, state string")
    ls.file_dedup_stream(spark, _stream(spark, f"{tmp_dir}/in", 2), lines, f"{tmp_dir}/copies",
                         f"{tmp_dir}/copies-progress")
    copies = ls.file_dedup_result(spark, f"{tmp_dir}/copies", no_ledger).collect()
    assert sorted(r.n_copies for r in copies) == [1, 1, 1, 3]
    assert {r.file_path for r in copies if r.n_copies == 3} == {next(iter(FILES))}

    known = spark.createDataFrame([("ITEM", hashlib.md5(b"3\tc").hexdigest().upper())],
                                  "table_name string, row_hash string")
    ls.snapshot_delta_stream(spark, _stream(spark, f"{tmp_dir}/in", 2), lines, known, "ITEM",
                             f"{tmp_dir}/delta", f"{tmp_dir}/delta-progress")
    new = ls.snapshot_delta_result(spark, f"{tmp_dir}/delta").collect()
    assert sorted(r.value for r in new) == ["1\ta", "2\tb", "4", "5\te", "x\td"]


def test_file_names_are_not_checked_on_every_line(spark, lines):
    files = fo.with_name_parts(lines.select("file_path").distinct()).filter("valid_name")
    valid = ls._chosen_files(files)
    plan = valid.join(ls._lines_of(lines, valid), "file_path")._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and valid.count() == 5


def test_results_before_the_first_batch_are_empty(spark, tmp_dir):
    no_ledger = spark.createDataFrame([], "md5 string, state string")
    for result in (ls.ingest_result(spark, tmp_dir + "/none"),
                   ls.file_dedup_result(spark, tmp_dir + "/none", no_ledger),
                   ls.snapshot_delta_result(spark, tmp_dir + "/none"),
                   ls.volume_result(spark, tmp_dir + "/none"),
                   ls.log_result(spark, tmp_dir + "/none")):
        assert result.count() == 0
