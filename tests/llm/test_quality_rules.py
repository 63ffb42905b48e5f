"""Quality ledger against a plain count of words, lines and windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from stageflow.llm import quality_rules as q


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_counts(spark):
    rng = random.Random(5)
    made_up = [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts = [None, "", " \n\t ", "a", "x\n\nx\n x\nx", "é#$ \x85\xa0 b|<>", "\x0b\x0ca b\r\n",
             "one two three four five six seven eight " * 3, "same " * 40, "w" * 50_000,
             *made_up, "\n".join(made_up[:20] * 2)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in q.ledger(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(t), t


def test_policies_and_ablations(spark):
    clean = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(0, clean), (1, "short"), (2, clean + " ### ###"), (3, "# short"), (4, None)],
        "doc_id long, text string")
    rows = q.ledger(docs)
    kept = [r.doc_id for r in rows.where(q.passes(q.STRICT)).collect()]
    assert kept == [0]
    assert sorted(r.doc_id for r in rows.where(q.passes(q.BASE)).collect()) == [0, 2]
    got = {r.rule: (r.n_failed, r.n_failed_only_this) for r in q.ablations(rows, q.STRICT).collect()}
    assert got["too_short"] == (3, 2)
    assert got["symbols"] == (2, 1)
    assert q.ledger(docs.limit(0)).count() == 0
