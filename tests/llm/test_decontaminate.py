"""Leaks against a comparison of every item with every place of every document."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from stageflow.llm import decontaminate as d


def _plain(docs, items):
    """Pairs whose words agree for half the item or more at some offset."""
    out = set()
    for doc, text in docs:
        words = d.plain_words(text)
        for item, passage in items:
            want = d.plain_words(passage)
            if len(want) < 5:
                continue
            for at in range(-len(want) + 1, len(words)):
                agree = sum(0 <= at + i < len(words) and words[at + i] == w for i, w in enumerate(want))
                if agree >= max(5, len(want) / 2):
                    out.add((doc, item, len(want), agree))
    best = {}
    for doc, item, n, agree in out:
        best[doc, item] = max(best.get((doc, item), (0, 0)), (agree, n))
    return best


def test_changed_passages_are_found(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 7, 12, 30, 60])))) for i in range(40)]
    items += [(90, "too short"), (91, None), (92, ""), (93, "?! ... --")]
    docs = [(100, None), (101, ""), (102, "... !!"), (103, "w1 " * 40_000), (104, items[4][1]),
            (105, items[4][1]), (105, items[4][1])]
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randint(1, 200))
        passage = items[i % 40][1].split()
        for _ in range(len(passage) * (i % 4) // 20):
            passage[rng.randrange(len(passage))] = "CHANGED"
        if i % 3:
            at = rng.randint(0, len(words))
            words[at:at] = [w.capitalize() + rng.choice(["", ",", "."]) for w in passage]
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_agree, r.item_words) for r in d.find_leaks(df, bench).collect()}
    want = _plain(docs[:3] + docs[4:], items)
    assert set(got) <= set(want)
    missed = set(want) - set(got)
    # Seeds may only miss items of which many words were changed, or any word of a short one.
    assert all(want[m][0] < (0.8 if want[m][1] >= d.SPAN else 1) * want[m][1] for m in missed), [
        want[m] for m in missed]
    assert len([m for m in missed if want[m][1] >= d.SPAN]) <= 0.02 * len(want)
    kept = d.drop_leaks(df, bench)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {x for x, _ in docs} - {x for x, _ in got}
    assert d.find_leaks(df.limit(0), bench).count() == 0
    assert d.drop_leaks(df, bench.limit(0)).count() == len(docs)
    assert d.drop_leaks(spark.createDataFrame([(None, items[4][1])], "doc_id long, text string"),
                        bench).count() == 1


def test_large_benchmarks_go_in_blocks(spark, monkeypatch):
    items = [(i, f"a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i} i{i}") for i in range(50)]
    monkeypatch.setattr(d, "BLOCK_CHARACTERS", 500)
    docs = spark.createDataFrame([(i, "x " + t) for i, t in items], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in d.find_leaks(docs, bench).collect()) == [
        (i, i) for i in range(50)]


def test_part_of_a_long_item_is_found(spark):
    item = [f"w{i}" for i in range(1000)]
    part = item[300:700]
    part[50::40] = ["CHANGED"] * len(part[50::40])
    docs = spark.createDataFrame([(1, "so " * 30 + " ".join(part)), (2, " ".join(item[-14:]) + " end"),
                                  (3, " ".join(item[500:512]) + " end")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(tuple(r) for r in d.find_leaks(docs, bench).collect()) == [
        (1, 7, -270, 391, 1000), (2, 7, -986, 14, 1000)]


def test_no_choice_of_changed_words_hides_an_item():
    for n in range(d.SPAN, 17):
        index = d.ItemIndex([(1, " ".join(f"w{i}" for i in range(n)))])
        item = index.items[0]
        for kept in combinations(range(n), max(5, (n + 1) // 2)):
            assert any(all(a + m in kept for m in mask) for mask in d.MASKS for a in kept), (n, kept)
        doc = np.zeros(n, np.int32)
        doc[list(kept)] = item[list(kept)]
        assert [r[:2] for r in index.overlaps([doc])] == [(0, 1)]


def test_changed_words_in_long_items_do_not_hide_them():
    rng = np.random.default_rng(3)
    for n in (16, 25, 40, 70, 200):
        index = d.ItemIndex([(1, " ".join(f"w{i}" for i in range(n)))])
        docs = []
        for _ in range(300):
            doc = index.items[0].copy()
            doc[rng.choice(n, n // 2, replace=False)] = 0
            docs.append(doc)
        thirds = index.items[0].copy()
        thirds[2::3] = 0
        halves = index.items[0].copy()
        halves[1::2] = 0
        assert len(index.overlaps([*docs, thirds, halves])) == 302


def test_many_shared_hashes_are_searched_in_groups(monkeypatch):
    index = d.ItemIndex([(i, f"a b c d e f g h i{i} j{i}") for i in range(20)])
    docs = [index.items[i % 20] for i in range(50)]
    whole = sorted(index.overlaps(docs))
    monkeypatch.setattr(d, "MAX_HITS", 500)
    assert sorted(index.overlaps(docs)) == whole
    assert len(whole) == 1000
