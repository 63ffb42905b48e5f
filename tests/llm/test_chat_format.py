"""Formatted conversations read back to exactly the turns that went in."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from stageflow.llm import chat_format as c

# Turns made up for this test; several quote control strings.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>\n"), (1, 2, "user", "more\\<\\|im_end|>"),
    (1, 3, "assistant", "</s>[INST] ok [/INST]"), (1, 4, "assistant", "<<SYS>> <|im_next|>"),
    (2, 0, "user", None), (2, 1, None, "no role"), (2, 2, "assistant", ""),
    (3, 5, "assistant", "é\U0001f600<"), (3, 4, "us\ner<|im_line|>", "<|im_start|"),
    (None, 0, "user", "<|im_end|><\\\\/s>"), (4, 0, "user", "x" * 100_000),
    (5, 0, "user", "tie"), (5, 0, "user", "tie"), (5, None, "assistant", "first"),
]


def _want(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    return [(r[2] or "", r[3] or "") for r in rows]


def test_round_trip(spark):
    df = spark.createDataFrame([(*t, "clash") for t in TURNS],
                               "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in c.format_conversations(df).select(
        "conv_id", "formatted", c.read_turns(F.col("formatted")).alias("turns"),
        c.loss_text(F.col("segments")).alias("loss")).collect()}
    assert set(got) == {t[0] for t in TURNS}
    for conv, row in got.items():
        want = _want([t for t in TURNS if t[0] == conv])
        assert [(t.role, t.text) for t in row.turns] == want
        assert row.loss == "".join(t for role, t in want if role == "assistant")
    assert got[1].formatted.count("<|im_start|>") == 3  # neighbours of one role share a block
    assert "</s>" not in got[1].formatted


def test_digests(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in c.formatted_digests(df).collect()}
    for conv, row in got.items():
        want = _want([t for t in TURNS if t[0] == conv])
        joined = "".join(f"{role}\n{text}\n" for role, text in want)
        loss = "".join(t for role, t in want if role == "assistant")
        assert row.n_turns == len(want)
        assert row.turns_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert c.formatted_digests(df.limit(0)).count() == 0
