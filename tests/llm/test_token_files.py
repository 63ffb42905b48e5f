"""Token files against the tokenizer run over each whole text."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stageflow.llm import token_files as t

TEXTS = ["", None, "one two  three", " lead", "trail ", "a\nb c.\n\n d\t e", "é ñ \U0001f600 中文 字",
         "x\x1cy \x1c z\x85 w\xa0 v", "<|endoftext|> a <|endoftext|>", "it's we'll don 't",
         "same words same words", "w" * 20_000, "many words " * 5_000, "a b", "   ", "a \n b"]


def test_files_hold_the_tokenizers_ids(spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = [(100 - i, x, 1) for i, x in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (99, None, 1), (None, "no id", 1)],
                                 "doc_id long, text string, tokens int")
    t.write_token_files(docs, path, f"{tmp_dir}/out")
    got = t.read_positions(spark, f"{tmp_dir}/out").orderBy("start").collect()
    at = 0
    for r, (doc, text) in zip(got, sorted([(None, "no id"), (99, None), *[x[:2] for x in rows]],
                                          key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.tokens) == (doc, at, len(want), want)
        at += len(want)
    assert [r.doc_id for r in t.read_tokens(spark, f"{tmp_dir}/out", [91]).collect()] == [91]
    sums = {r.start: r.ids_crc32 for r in t.read_positions(spark, f"{tmp_dir}/out").select(
        "doc_id", "start", "tokens").mapInArrow(
            t._checksums, "doc_id long, start long, n_tokens long, ids_crc32 long").collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in got}


def test_layout_of_the_files(spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('number ', id, ' of many') AS text")
    t.write_token_files(docs, path, f"{tmp_dir}/out")
    group = pq.ParquetFile(glob.glob(f"{tmp_dir}/out/*.parquet")[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)
    assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index
    t.write_token_files(docs.limit(0), path, f"{tmp_dir}/none")
    assert t.read_positions(spark, f"{tmp_dir}/none").count() == 0


def test_pieces_have_the_ids_of_the_whole_text():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = [*" \n\t'.-sa1\xe9\u4e2d\xa0\x85\u2028\u3000\x1c\0", "  ", "'ll", "don", "\r\n", "<|endoftext|>"]
    draw = random.Random(5)  # texts made up for the test
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(20_000)]
    prefixed = Tokenizer.from_str(plain.to_str())
    prefixed.pre_tokenizer = ByteLevel(add_prefix_space=True)
    for tokenizer in (plain, prefixed):
        encoder = t.Encoder(tokenizer.to_str())
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        for _ in range(2):
            assert encoder.encode(pa.array(texts)).to_pylist() == want
            encoder.older, encoder.known = encoder.known, {}


def test_known_pieces_are_not_encoded_again():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = t.Encoder(f.read())
    encoder.encode(pa.array(["One  (two) three.\n\n  Four, five"]))
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: given.extend(texts) or encode(texts)
    encoder.encode(pa.array(["One  (two) three, five.\n\n  Four six"]))
    assert "".join(given).split() == ["six"]


def test_positions_are_found_without_a_shuffle_of_ids(spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    t.write_token_files(spark.range(50).selectExpr("id AS doc_id", "'some text' AS text"), path, f"{tmp_dir}/out")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = t.read_positions(spark, f"{tmp_dir}/out")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
