"""Archives read back to exactly the pages written, and single URLs are found."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from stageflow.llm import warc

PAGES = [(i, f"http://Host{i % 7}.example.com/p/{i}?q=1#top", f"<p>page {i // 3}</p>") for i in range(300)]
PAGES += [(900, None, None), (901, "", ""), (902, "not a url\r\nX: y", "é\U0001f600\r\n\r\nx" * 3),
          (None, "http://a.example.com/", "<p>page 1</p>"), (None, "http://b.example.com/", "only here"),
          (7, "http://host0.example.com/again", "<p>page 2</p>"), (903, "http://[::1/", "z" * 3_000_000)]


def _want(pages, least=0):
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        if page is not None and len(data) >= least:
            first[data] = min(first.get(data, page), page)
    out = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = data in first and first[data] != page
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", first[data] if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 20)
    df = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, first_id string")
    for least in (0, 14):
        warc.write_archive(df, f"{tmp_dir}/{least}", least)
        got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
               for r in warc.read_archive(spark, f"{tmp_dir}/{least}").collect()]
        assert sorted(got, key=str) == _want(PAGES, least)
    for name in glob.glob(f"{tmp_dir}/0/archive/*.gz"):
        with gzip.open(name) as f:  # the whole file is one valid gzip stream
            assert f.read(8) == b"WARC/1.1"
    keys = [r.first_key for r in spark.read.parquet(f"{tmp_dir}/0/directory").orderBy("first_key").collect()]
    assert len(keys) > 10


def test_lookup(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 5)
    same = [(1000 + i, "https://busy.example.com/", str(i)) for i in range(40)]
    df = spark.createDataFrame(PAGES[:100] + same, "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_dir}/a")
    urls = spark.createDataFrame([("http://host3.example.com:80/p/3?q=1",), ("http://host3.example.com/none",),
                                  ("http://busy.example.com/",), (None,), ("zzz",)], "url string")
    got = sorted(r.page_id for r in warc.find_captures(urls, f"{tmp_dir}/a").collect())
    assert got == [3, *range(1000, 1040)]


def test_empty_table(spark, tmp_dir):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_dir}/none")
    assert warc.read_archive(spark, f"{tmp_dir}/none").count() == 0


def test_url_keys_sort_hosts_together():
    assert warc.url_key("http://www.Example.com:8080/a?b=1#c") == "com,example,www)/a?b=1"
    assert warc.url_key(None) == ")/"
