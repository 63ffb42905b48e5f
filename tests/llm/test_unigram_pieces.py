"""Pieces against the library's own best-score search, and chunks against whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stageflow.llm import unigram_pieces as u

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return u.Pieces(MODEL)


def _texts():
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["Hello world, this is a test.", "a", " ", "  two  spaces   here  ", "don't stop", "x" * 300]
    texts += ["".join(rng.choice(letters + "   .,") for _ in range(rng.randint(1, 120))) for _ in range(80)]
    return texts


def test_same_pieces_as_the_library(pieces):
    with open(MODEL, "rb") as f:
        # The same vocabulary, with the model type field set to unigram.
        plain = sentencepiece.SentencePieceProcessor(model_proto=f.read() + bytes([0x12, 2, 0x18, 1]))
    # Lone spaces score so low that the library's 32-bit sums can no longer tell the rest apart.
    for text in {" ".join(t.split()) for t in _texts()}:
        assert np.frombuffer(pieces.encode(text), "<i4").tolist() == plain.encode(text), text


def test_chunks_give_the_pieces_of_the_whole(spark):
    texts = _texts() + [None, "", "é\n▁ \U0001f600中文", "▁", "\t\n ", "nospaces" * 40, "中文字" * 60]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "no id " * 30, 1)],
                                 "doc_id long, text string, n_tokens int")
    whole = {r.doc_id: r for r in u.encode_documents(docs, MODEL, 10_000).collect()}
    for chunk in (7, 40):
        got = {r.doc_id: r for r in u.encode_documents(docs, MODEL, chunk).collect()}
        assert len(got) == len(texts) + 1
        assert {k: r.token_ids for k, r in got.items()} == {k: r.token_ids for k, r in whole.items()}


def test_decoding(spark, pieces):
    texts = ["é\n▁ \U0001f600", "", None, " lead  trail ", "word " * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = u.encode_documents(docs, MODEL).select("text", u.decoded(F.col("token_ids"), pieces, spark).alias("back"))
    assert all(r.back == (r.text or "") for r in rows.collect())
    assert u.encode_documents(docs.limit(0), MODEL).count() == 0
