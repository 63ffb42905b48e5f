"""Extract files found in a real folder, against the same files held as tables."""

from __future__ import annotations

from stageflow.operators.files import discover_files, discover_in_folder


def test_listing_reads_no_content(spark, tmp_path):
    # Spark refuses to read a file of this size whole; the file is sparse and takes no space.
    with open(tmp_path / "BIG.EXT", "wb") as out:
        out.truncate(3 << 30)
    assert discover_in_folder(spark, str(tmp_path)).first()["length"] == 3 << 30
