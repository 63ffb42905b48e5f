"""Main text of web pages, from the container paths that a host's pages agree on.

Every page names the container that holds most of its running text. Containers
are written as paths of tags and classes without numbers, so the pages of one
template give the same path. The path with most votes on a host is then used to
extract all of that host's pages; a page without it uses its own choice.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.session import cut_lineage

# Comments, elements whose content is no markup, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noscript|template|svg|select|xmp)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.S | re.I)
CONTAINERS = frozenset("html body main article section div table tbody thead tr td th ul ol dl form nav "
                       "header footer aside figure details dialog fieldset menu button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset("p li dt dd pre blockquote hr address figcaption "
                                "caption summary center tfoot legend option".split())
# Never the article, whatever they hold; forms can span a whole page.
ASIDE_TAGS = frozenset("nav footer aside menu dialog button".split())
FORM_TAGS = frozenset(("form", "fieldset"))
KEPT_TAGS = frozenset("html body article main".split())
# A class, id or role that is one of these marks a container as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead topbar cookie cookies consent gdpr notice alert popup "
    "modal overlay newsletter subscribe signup share sharing social related recommended comment comments "
    "disqus reply replies respond widget contentinfo complementary search login".split())
# They do so in compounds with these too (site-footer), but not with others (has-sidebar).
PLAIN_WORDS = frozenset(
    "site global main top bottom left right primary secondary list area box bar wrapper wrap container "
    "section block inner links link item items form button buttons body "
    "post posts entry article articles".split())
SENTENCE_CHARACTERS = 40
SENTENCE_ENDS = tuple(".!?:…。！？")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    """One block of text, the path of its container, and its characters outside links."""

    path: str
    text: str
    plain_chars: int
    is_heading: bool = False


class _Aside:
    """A container that looks like no part of the article."""

    def __init__(self, tag: str, named: bool, page_head: bool):
        self.tag, self.named, self.page_head, self.has_title = tag, named, page_head, False


def _is_aside_name(name: str) -> bool:
    parts = {w for w in re.split(r"[^a-z]+", name) if w}
    return bool(parts & ASIDE_WORDS) and parts <= ASIDE_WORDS | PLAIN_WORDS


def _container(tag: str, attributes: str, inside: list) -> tuple[str, str, _Aside | None]:
    """Tag, its step in the path, and what speaks against it, if anything."""
    names = {k.lower(): v.strip("\"'").lower() for k, v in NAMES.findall(attributes)} if attributes else {}
    words = " ".join(names.values()).split()
    classes = sorted(re.sub(r"\d+", "", names.get("class", "")).split())
    step = ".".join([tag, *classes])
    if tag in KEPT_TAGS:
        return tag, step, None
    page_head = (tag == "header" or "header" in words or "site-header" in words) \
        and not any(t in ("article", "main") for t, *_ in inside)
    named = page_head or any(map(_is_aside_name, words))
    return tag, step, _Aside(tag, named, page_head) if named or tag in ASIDE_TAGS or tag in FORM_TAGS else None


def _without_asides(found: list[tuple[Block, tuple[_Aside, ...]]]) -> list[Block]:
    """The blocks outside asides, and those of asides that hold the article after all.

    A form, or an aside with the page's title or main element, is kept when it has more
    running text than the page has outside it. Where nothing at all would be left, the
    aside with most sentences is kept, save for menus, footers and the like.
    """
    asides = list(dict.fromkeys(a for _, around in found for a in around))
    if not asides:
        return [b for b, _ in found]
    open_to = {a for a in asides if a.tag not in ASIDE_TAGS and not a.page_head
               and (a.has_title or not a.named)}
    kept: set[_Aside] = set()

    def amount(blocks: list[Block]) -> tuple[int, int]:
        sizes = [b.plain_chars for b in blocks]
        return sum(n for n in sizes if n >= SENTENCE_CHARACTERS), sum(sizes)

    held: dict[_Aside, list[Block]] = defaultdict(list)
    for b, around in found:
        if open_to.issuperset(around):
            for aside in around:
                held[aside].append(b)
    outside = amount([b for b, around in found if not around])
    for aside, blocks in held.items():
        if amount(blocks) > outside:
            kept.add(aside)
            outside = amount([b for b, around in found if kept.issuperset(around)])
    out = [b for b, around in found if kept.issuperset(around)]
    if not any(b.plain_chars for b in out):
        rest: dict[_Aside, list[Block]] = defaultdict(list)
        for b, around in found:
            if around and not any(a.tag in ASIDE_TAGS for a in around):
                rest[around[0]].append(b)
        most = max(rest.values(), key=amount, default=[])
        out = most if amount(most)[0] else out
    return out


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of a page outside menus, adverts, forms and the like, in page order."""
    out: list[tuple[Block, tuple[_Aside, ...]]] = []
    stack: list[tuple[str, str, _Aside | None]] = []
    around: tuple[_Aside, ...] = ()
    pieces: list[str] = []
    path, in_link, in_heading, link_chars, at = "", False, False, 0, 0
    page = page or ""

    def close_block() -> None:
        nonlocal link_chars
        text = "".join(pieces)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            out.append((Block(path, text, max(0, len(text) - link_chars), in_heading), around))
        pieces.clear()
        link_chars = 0

    # No tag ends behind the last ">"; comments and scripts without an end reach to it.
    for found in MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if found.start() > at:
            pieces.append(page[at:found.start()])
            link_chars += in_link and found.start() - at
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        in_heading = tag in HEADINGS and not found[2]
        if tag in ("h1", "main"):
            for aside in around:
                aside.has_title = True
        if tag not in CONTAINERS:
            continue
        if not found[2]:
            stack.append(_container(tag, found[4], stack))
        elif any(t == tag for t, *_ in stack):
            while True:
                if stack.pop()[0] == tag:
                    break
        path = ">".join(step for _, step, _ in stack)
        around = tuple(aside for *_, aside in stack if aside)
    cut_off = at and found[0][:2] != "</" and (found[1] or found[0].startswith("<!--")) \
        and not found[0].endswith(("-->", ">") if found[1] is None else f"</{found[1]}>")
    if not cut_off:
        pieces.append(page[at:])
    close_block()
    return _without_asides(out)


def best_path(blocks: list[Block]) -> tuple[str, float]:
    """The container with most running text, and its score.

    Text counts in full for its own container and half for the one above. Where
    the winner lies in an article or main element, that whole element is meant.
    Elsewhere it grows to the containers above while what they add is mostly
    headings and sentences, so that a title or lead beside the text comes along.
    """
    scores: dict[str, float] = defaultdict(float)
    for b in blocks:
        scores[b.path] += b.plain_chars
        scores[b.path.rpartition(">")[0]] += b.plain_chars / 2
    if not scores:
        return "", 0.0
    path, score = max(scores.items(), key=lambda x: (x[1], x[0]))
    steps = path.split(">")
    for name in ("article", "main"):
        for i, step in enumerate(steps):
            if step.split(".")[0] == name:
                return ">".join(steps[:i + 1]), score
    return _with_neighbours(blocks, path), score


def _is_under(path: str, container: str) -> bool:
    return not container or path == container or path.startswith(container + ">")


def _with_neighbours(blocks: list[Block], path: str) -> str:
    """The highest container above ``path`` that adds mostly headings and sentences."""
    above, rest = path, [b for b in blocks if not _is_under(b.path, path)]
    while above and rest:
        above = above.rpartition(">")[0]
        added = [b for b in rest if _is_under(b.path, above)]
        if not added:
            continue
        wanted = sum(len(b.text) for b in added if b.is_heading or (
            2 * b.plain_chars > len(b.text)
            and (len(b.text) >= SENTENCE_CHARACTERS or b.text.endswith(SENTENCE_ENDS))))
        if 2 * wanted <= sum(len(b.text) for b in added):
            break
        path, rest = above, [b for b in rest if not _is_under(b.path, above)]
    return path


def text_under(blocks: list[Block], path: str | None) -> str:
    """The blocks in a container, one a line; those of the page's own best one if it has none."""
    def inside(p: str) -> list[str]:
        return [b.text for b in blocks if _is_under(b.path, p)]
    return "\n".join((inside(path) if path else []) or inside(best_path(blocks)[0]))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        best = [best_path(blocks_of(page)) for page in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "path": [b[0] for b in best],
                            "score": [float(b[1]) for b in best]})


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host: most pages, then most text, then by name."""
    return pages.select(_host(F.col("url")).alias("host"), "html") \
        .mapInPandas(_votes, "host string, path string, score double").where("score > 0") \
        .groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(F.floor("score")).alias("score")) \
        .groupBy("host").agg(F.max(F.struct("n", "score", "path"))["path"].alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every page (page_id, url, html).

    Text is empty where a page has none, for null html too. Pages without a URL
    vote as one host. The paths are stored first, so Spark sees how large they are
    and only sends them to every task when that is little.
    """
    paths = cut_lineage(host_paths(pages), "host-paths")

    @F.pandas_udf("string")
    def text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_under(blocks_of(h), p) for h, p in zip(html, path)], dtype=object)
    return pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")) \
        .join(paths, "host", "left") \
        .select("page_id", "url", text("html", "path").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
