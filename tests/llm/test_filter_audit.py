"""Filter audit against plain SQL, and the matrix against plain counts."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from stageflow.llm import filter_audit as f
from stageflow.llm import term_matrix as m


def _by_sql(docs, labels):
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("labels", labels.toArrow())
    return sorted(con.execute(f.FILTER_AUDIT_SQL).fetchall())


def _rows(df):
    return sorted(tuple(r) for r in df.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley").collect())


def test_matrix_counts_words(spark, monkeypatch):
    texts = [None, "", " \t\n", "a b a", "A a\x0bb\r\nc", "é é \x85 \xa0", "x " * 5000, "w" * 70_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    matrix, dictionary = m.term_matrix(docs.repartition(3))
    names = {r.term: bytes(r.word).decode() for r in dictionary.collect()}
    assert len(set(names.values())) == len(names)
    found = {}
    for r in matrix.collect():
        starts, terms, counts = (np.frombuffer(x, t).tolist() for x, t in (
            (r.starts, "<i4"), (r.terms, "<i8"), (r.counts, "<i4")))
        for i, doc in enumerate(r.docs):
            found[doc.id] = {names[terms[c]]: counts[c] for c in range(starts[i], starts[i + 1])}
    assert found == {i: Counter(w.decode() for w in (t or "").encode().split())
                     for i, t in enumerate(texts)}


def test_long_batches_become_several_shards():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "c" * 50, "", "dd", "e" * 9]})
    parts = [s.column("text").to_pylist() for s in m.slices(iter([batch]), 10)]
    assert sum(parts, []) == batch.column("text").to_pylist() and len(parts) > 2


def test_memory_follows_distinct_words_not_tokens():
    import tracemalloc

    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": ["one two three four " * 500] * 1000})
    tracemalloc.start()
    try:
        shard, = m._count(iter([batch]))
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()
    assert np.frombuffer(shard.column("counts")[0].as_py(), "<i4").tolist() == [500] * 4000


def test_audit_equals_sql(spark):
    varied = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "", varied, varied, varied, varied + " #", "LOUD " + varied.upper(), "w " * 150,
             "short", "short", "SHOUT $", varied + " x"]
    docs = spark.createDataFrame(
        [(i * 3, t, ["en", "fr", None, ""][i % 4], "other") for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, toxic string")
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 1), (12, 1, 1), (27, None, 1), (30, 0, None)],
                                   "doc_id long, quality int, toxic int")
    got = _rows(f.audit(docs, labels))
    assert len(got) == 3 * 600
    assert got == _by_sql(docs, labels)
    assert f.audit(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("size", ["sf0.001"])
def test_audit_of_documents_equals_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert _rows(f.document_filter_audit(spark, folder)) == _by_sql(docs, labels)
