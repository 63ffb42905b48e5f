"""Groups of near copies against a comparison of all pairs of small tables."""

from __future__ import annotations

import random
import re

import pytest

from stageflow.llm import jaccard_join as j


def _set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain(rows):
    sets = [_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    low = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            low[root(i)] = min(low.get(root(i), doc), doc)
    return sorted(((doc, len(s), low.get(root(i)) if s else doc)
                   for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def _texts(seed, vocabulary, sizes, n):
    """Made-up texts in families: each changes a few words of an earlier one."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        words = rng.choice(out).split() if out and rng.random() < 0.6 else rng.choices(vocabulary, k=rng.choice(sizes))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words = words[:rng.randint(max(1, len(words) - 3), len(words))]
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    vocabulary = [f"v{i}" for i in range(60)]
    texts = _texts(seed, vocabulary, [3, 5, 8, 10, 13, 16, 17, 30], 250)
    texts += _texts(seed + 10, vocabulary, [60, 200], 120)
    shared = " ".join(random.Random(seed).choices(vocabulary, k=70))
    texts += [f"{shared} {t}" for t in texts[:60]]  # a passage that many documents share
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "\xa0"), (2004, "ONE Two"), (2005, "one\ttwo"),
             (None, "one two"), (None, "alone without an id"), (7, texts[0]), (7, texts[0]), (7, "other text"),
             (2006, "w " * 30_000), (2007, "y" * 70_000 + "z"), (2008, "y" * 4_465 + "z" + "y" * 65_535)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in j.similar_groups(df).collect()), key=str)
    assert got == _plain(rows)


def test_small_sets_share_a_subset_key():
    keys = j.Keys(j.LARGEST_SMALL_SET, j.np.empty(0, j.np.uint64))
    rng = random.Random(4)
    for _ in range(2000):
        a = set(rng.sample(range(1, 20), rng.randint(1, 12)))
        b = (a - set(rng.sample(sorted(a), rng.randint(0, min(2, len(a) - 1))))) | set(rng.sample(range(1, 20), rng.randint(0, 2)))
        if len(b) <= 12:
            x, y = (j.np.array(sorted(s), j.np.uint64) for s in (a, b))
            meet = bool(set(keys.of(x).tolist()) & set(keys.of(y).tolist()))
            similar = 100 * len(a & b) >= 80 * len(a | b)
            assert meet or not similar


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"x{i}" for i in range(100))
    rows = [(3, long, 1), (1, long + " end", 2), (2, "different words stand here now", 3), (4, None, 4),
            (None, long, 5), (2, "different words stand here now", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    out = j.keep_one_of_each(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id or 0, r.n) for r in out.collect()) == [(0, 5), (1, 2), (2, 3), (4, 4)]
    assert j.similar_groups(df.limit(0)).count() == 0
