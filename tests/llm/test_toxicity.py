"""The factorization machine on held-out rows, and on pairs that no single word gives away."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from stageflow.llm import toxicity as t

FILLER = [f"word{i}" for i in range(400)]


def _frames(spark, n=1500):
    """Made-up texts: toxic when they hold one of three invented insults."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(FILLER, k=rng.randint(5, 200))
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Zorkhead", "BLIBBER", "gnarlwit"])
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    docs += [(n, None, 0.5), (n + 1, "", 0.5), (None, "gnarlwit " * 50_000, 0.5), (5, docs[5][1], 0.5)]
    labels += [(n, None), (None, 1), (5, labels[5][1])]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels))


def test_held_out_accuracy(spark):
    docs, labels, truth = _frames(spark)
    model = t.train(docs, labels)
    rows = docs.select("doc_id", t.score_of(spark, model, docs.text).alias("score"),
                       t.is_held_out(docs.doc_id).alias("held_out")).collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert len(held) > 200
    assert np.mean([(r.score >= 0.5) == bool(truth[r.doc_id]) for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    kept = t.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {k for k, v in truth.items() if v == 0 and k is not None}


def test_pairs_beyond_additive_weights():
    rng = random.Random(1)
    texts, labels = [], []
    for _ in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(["slur"] * a + ["group"] * b + rng.choices(FILLER, k=5)))
        labels.append(int(a and b) if rng.random() < 0.99 else 0)
    terms = [np.unique(np.array([t.bucket(w) for w in x.split()], np.uint32)) for x in texts]
    model = t.fit(np.array(labels, float), terms, np.arange(len(texts)))
    score = model.scores(pd.Series(["slur group", "slur", "group", "", None]))
    assert score[0] > 0.9 and max(score[1:]) < 0.2
    assert np.abs(model.factors).max() > 0.3


def test_nothing_to_learn(spark):
    docs, labels, _ = _frames(spark, 20)
    assert t.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert t.drop_toxic(docs.limit(0), labels).count() == 0
