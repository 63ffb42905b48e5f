"""Language-model scores: token counts against plain Python, and the model on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np

from stageflow.llm import context_mixing as c


def _plain(rows):
    """Base scores by plain counting."""
    def tokens(text):
        return [*((text or "").encode().lower().split()), None]
    counts = Counter(t for _, text, held in rows if not held for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    return {i: (len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(text)))
            for i, text, _ in rows}


def _scored(df):
    return {r.id: r for r in c.score_texts(df).collect()}


def test_base_scores_equal_plain_counts(spark):
    texts = [None, "", " \n", "The the THE É é", "a b\x0bc\x85d", "x" * 5000 + " tail", "unseen here", "a b",
             "a " * 3000, "a b"]
    rows = [(i, t, i in (6, 7)) for i, t in enumerate(texts)]
    got = _scored(spark.createDataFrame(rows, "id long, text string, held_out boolean").repartition(3))
    want = _plain(rows)
    assert len(got) == len(rows)
    for i, (n, known, total, base) in want.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total), i
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9), i
        assert r.score < 0 and math.isfinite(r.score) and r.bits_per_byte > 0
    assert got[7].score == got[9].score


def test_no_texts_and_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a b", True)], "id long, text string, held_out boolean")
    got = _scored(df)[1]
    assert (got.n_known, got.train_tokens, got.base_score) == (0, 0, 0.0)
    assert math.isclose(got.bits_per_byte, 8, rel_tol=0.02)
    assert c.score_texts(df.limit(0)).count() == 0


def test_probabilities_of_all_bytes_add_up_to_one():
    rng = np.random.default_rng(1)
    n_slots = c.LEAST_SLOTS
    model = c.Model(rng.integers(0, 9, 2 * n_slots).astype(np.float32),
                    rng.random((c.GATES, c.PREDICTORS)).astype(np.float32),
                    rng.normal(size=(256, c.LEVELS)).astype(np.float32))
    words = [b"ab" + bytes([i]) for i in range(256)]
    bits = next(c.spell(words, np.full(256, 2), np.zeros(256, np.uint64), n_slots))
    assert math.isclose((2.0 ** c.log2_of(model, bits)).sum(), 1, rel_tol=1e-4)


def _by_last_bytes(docs, order):
    """Bits a byte of held-out texts by smoothed counts of each byte after the last ``order`` ones."""
    def spelled(text):
        return b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\n"
    pairs, contexts = Counter(), Counter()
    bits = size = 0
    for held in (False, True):
        for r in docs:
            if (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) != held:
                continue
            raw = b"\n" * order + spelled(r.text)
            for i in range(order, len(raw)):
                context, pair = raw[i - order:i], raw[i - order:i + 1]
                if held:
                    bits -= math.log2((pairs[pair] + 0.05) / (contexts[context] + 0.05 * 256))
                    size += 1
                else:
                    pairs[pair] += 1
                    contexts[context] += 1
    return bits / size


def test_mixing_beats_single_contexts_on_held_out_documents(spark, sf001):
    rows = c.document_scores(spark, sf001).where("held_out").collect()
    bits = [-r.score / math.log10(2) for r in rows]
    mean = sum(bits) / sum(b / r.bits_per_byte for b, r in zip(bits, rows))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert mean < min(_by_last_bytes(docs, order) for order in (1, 2, 3))
