"""Web archives with a two-level capture index.

Each task writes the records of its pages to one archive file, every record a
gzip member of its own. The captures are then sorted by reversed-host URL key and
written in compressed blocks; a directory keeps the first key of each block.
Reading starts in the directory, opens single blocks, and fetches single records
by their byte ranges.

Files carry unique names and only those of finished tasks enter the index, so a
task that is run again leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.shared_files import SharedFiles
from stageflow.session import scratch_path

BLOCK_CAPTURES = 2_000
CAPTURED_AT = "2025-01-01T00:00:00Z"
CAPTURE = "url_key string, page_id long, file string, offset long, length long"
DIRECTORY = ("first_key string, last_key string, index_file string, offset long, length long, "
             "n_captures long")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then path and query; scheme and port do not count."""
    rest = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "", (url or "").strip()).split("#")[0]
    host, slash, path = rest.partition("/")
    host = re.sub(r":\d+$", "", host.rpartition("@")[2].lower())
    return quote(",".join(reversed(host.split("."))) + ")/" + path, safe="/?&=%,;:@!$'()*+~#[]")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return "<urn:page:%s>" % ("" if page_id is None else page_id)


def _page(name: str | None) -> int | None:
    found = name[len("<urn:page:"):-1] if name else ""
    return int(found) if found else None


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            revisit_of: int | None, is_revisit: bool) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    body = http if is_revisit else http + payload
    uri = "".join(c if c.isprintable() else quote(c, errors="replace") for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
             f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {CAPTURED_AT}",
             *([f"WARC-Target-URI: {uri}"] if url else []),
             f"WARC-Payload-Digest: sha1:{digest}",
             *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                f"WARC-Refers-To: {_name(revisit_of)}"] if is_revisit else []),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    head = "\r\n".join(lines).encode("utf-8", "replace")
    return gzip.compress(head + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def _parse(data: bytes) -> tuple:
    """A record's fields; the digest of a stored payload is checked."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
            _page(fields.get("WARC-Refers-To")), size, digest)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes pages (page_id, url, html) as archives with their capture index below ``folder``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    ``min_revisit_bytes``, the one of the smallest page_id is stored and the others
    revisit it. Rows that repeat that page_id are stored too, as a record never
    revisits itself; a null page_id is stored only where no other page has the
    payload. Other columns are ignored. The folder must be new.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")) \
        .withColumn("sha", F.sha1("payload"))
    copied = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = rows.join(copied, "sha", "left").select(
        "page_id", "url", "payload", "first_id",
        (F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id")))
        .alias("is_revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = []
            for page, url, data, first, revisit in batch.itertuples(index=False):
                page = None if pd.isna(page) else int(page)
                record = _record(page, url, data, _digest(data),
                                 int(first) if revisit else None, revisit)
                stream = stream or SharedFiles(f"{folder}/archive").create(name)
                stream.write(record)
                out.append((url_key(url), page, name, offset, len(record)))
                offset += len(record)
            yield _frame(out, CAPTURE)
        if stream:
            stream.close()

    found.mapInPandas(write, CAPTURE).write.parquet(f"{folder}/captures")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream, offset, rows, waiting = f"block-{uuid.uuid4().hex}.idx", None, 0, [], []

        def close_block(captures: list[tuple]) -> None:
            nonlocal stream, offset
            lines = "\n".join("\t".join("" if x is None else str(x) for x in c) for c in captures)
            data = zlib.compress(lines.encode())
            stream = stream or SharedFiles(f"{folder}/index").create(name)
            stream.write(data)
            rows.append((captures[0][0], captures[-1][0], name, offset, len(data), len(captures)))
            offset += len(data)

        for batch in batches:
            waiting += [(k, None if pd.isna(p) else int(p), *x) for k, p, *x in batch.itertuples(index=False)]
            while len(waiting) >= BLOCK_CAPTURES:
                close_block(waiting[:BLOCK_CAPTURES])
                del waiting[:BLOCK_CAPTURES]
        if waiting:
            close_block(waiting)
        if stream:
            stream.close()
            yield _frame(rows, DIRECTORY)

    spark.read.schema(CAPTURE).parquet(f"{folder}/captures") \
        .repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id") \
        .mapInPandas(index, DIRECTORY).write.parquet(f"{folder}/directory")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {part.split()[0]: "Int64" for part in schema.split(", ") if part.endswith(" long")}
    return pd.DataFrame(rows, columns=names).astype(kinds)


def _captures(files: SharedFiles, index_file: str, offset: int, length: int) -> list[list[str]]:
    return [line.split("\t") for line in zlib.decompress(
        files.read(index_file, offset, length)).decode().split("\n")]


def _fetch(archive: SharedFiles, captures: list[list[str]]) -> pd.DataFrame:
    """The records of some captures, read in file order."""
    places = sorted((file, int(offset), int(length)) for _, _, file, offset, length in captures)
    return _frame([_parse(archive.read(*p)) for p in places], RECORD)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, found through the index: page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (of the full payload, for revisits too)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, archive = SharedFiles(f"{folder}/index"), SharedFiles(f"{folder}/archive")
        for batch in batches:
            for block in batch.itertuples(index=False):
                yield _fetch(archive, _captures(index, block.index_file, block.offset, block.length))
    blocks = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    return blocks.repartition("index_file", "offset").mapInPandas(read, RECORD)


@dataclass
class _Part:
    """One index file's blocks, by first key."""

    keys: list[str]
    blocks: list[tuple[str, str, int, int]]

    def holding(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Blocks that can hold a key: from the last that starts below it."""
        at = max(0, bisect.bisect_left(self.keys, key) - 1)
        for last, file, offset, length in self.blocks[at:]:
            if self.keys[at] > key:
                return
            if last >= key:
                yield file, offset, length
            at += 1


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """The records of the given URLs (column url); URLs that were never captured give none.

    URLs are matched by key. Each index file whose keys span a wanted one is searched
    in one group, together with its own part of the directory.
    """
    @F.pandas_udf("string")
    def key(column: pd.Series) -> pd.Series:
        return column.map(url_key)

    def directory() -> DataFrame:
        return urls.sparkSession.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    wanted = urls.select(key("url").alias("key")).distinct()
    # One row per index file, of which there are as many as tasks that sorted the index.
    parts = directory().groupBy("index_file").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high"))
    found = wanted.join(parts, F.col("key").between(F.col("low"), F.col("high"))).select("key", "index_file")

    def search(keys: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(keys) or not len(part):
            return _frame([], RECORD)
        part = part.sort_values("offset")
        tree = _Part(list(part["first_key"]), list(
            part[["last_key", "index_file", "offset", "length"]].itertuples(index=False, name=None)))
        index, archive = SharedFiles(f"{folder}/index"), SharedFiles(f"{folder}/archive")
        asked = set(keys["key"])
        places = {p for k in asked for p in tree.holding(k)}
        return _fetch(archive, [c for p in sorted(places) for c in _captures(index, *p) if c[0] in asked])

    return found.groupBy("index_file").cogroup(directory().groupBy("index_file")).applyInPandas(search, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages, then reads every record back through the index."""
    folder = scratch_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
