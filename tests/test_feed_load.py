"""Partner feeds with made-up records against a plain reading of them."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from stageflow.jobs import landing
from stageflow.plans import staging_load as sl
from stageflow.sources.tables import Tables, load_specs


def test_quarantined_lines_under_the_same_and_a_revised_map(spark, sf0001):
    t = Tables(spark, sf0001)
    quarantined = landing.quarantine_rejected_records(spark, sf0001)
    same = sl.reload_report(spark, quarantined, load_specs(t.column_map)).collect()
    assert len(same) == quarantined.count() > 0
    assert all(not r.would_load and r.new_column == r.old_column for r in same)
    # With every column as text, every line loads.
    text = t.column_map.withColumn("data_type", F.lit("STRING"))
    loads = sl.reload_report(spark, quarantined, load_specs(text)).collect()
    assert len(loads) == len(same) and all(r.would_load and r.new_column is None for r in loads)
