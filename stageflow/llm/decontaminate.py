"""Finds benchmark items inside documents, with words changed here and there.

Spaced seeds hash three words at fixed offsets and ignore the places between, so a
changed word spoils only the windows that look at it. Where half of an item's words
agree, some three of them stand close enough for one of the masks, so no such item
of eight words or more is missed. Where a document shares enough hashes with an item
at one offset, the two are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets that each mask looks at; the places between are ignored.
# If every three successive agreeing words spanned more than these masks do, fewer than
# half of the words would agree. Only items of twelve words need the last mask.
MASKS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4), (0, 1, 5))
# Shorter items must agree in full.
SPAN = 8
MIN_ITEM_WORDS = 5
MIN_SHARE = 0.5
# So many agreeing words within so many successive ones count, however long the item is.
STRETCH_AGREE, STRETCH_WORDS = 13, 15
BLOCK_CHARACTERS = 20_000_000
# Documents are searched in smaller groups when they share more hashes than this.
MAX_HITS = 4_000_000
CACHED_WORDS = 400_000
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’…¿¡–—"


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (x.strip(PUNCTUATION) for x in (text or "").lower().split()) if w]


class _WordIds(dict):
    """Ids of the benchmark's words, 0 for others, -1 for bare punctuation; by word as written."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, raw: str) -> int:
        word = raw.strip(PUNCTUATION)
        self[raw] = found = self.known.get(word, 0) if word else -1
        return found


class ItemIndex:
    """Spaced-seed hashes of benchmark items, and the items for checking hits."""

    def __init__(self, items: list[tuple[int, str | None]]):
        texts = [(item, plain_words(text)) for item, text in items]
        texts = [(item, words) for item, words in texts if len(words) >= MIN_ITEM_WORDS]
        self.names = [item for item, _ in texts]
        self.words = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in texts for w in ws}))}
        self.items = [np.array([self.words[w] for w in ws], np.int32) for _, ws in texts]
        self.factors = np.random.default_rng(7).integers(1, 1 << 62, 1 << 4, dtype=np.uint64) * 2 + 1
        self.least_hits = np.array([_least_hits(len(x)) for x in self.items], np.int64)
        # Short items are looked up whole.
        short = sorted({len(x) for x in self.items if len(x) < SPAN})
        self.masks = [*MASKS, *[tuple(range(n)) for n in short]]
        self.tables = []
        for k, mask in enumerate(self.masks):
            found = [(self._codes(x, mask), i) for i, x in enumerate(self.items)
                     if (len(x) >= SPAN if k < len(MASKS) else len(x) == len(mask))]
            codes = np.concatenate([c for c, _ in found] or [np.empty(0, np.uint64)])
            owner = np.concatenate([np.full(len(c), i) for c, i in found] or [np.empty(0, int)])
            at = np.concatenate([np.arange(len(c)) for c, _ in found] or [np.empty(0, int)])
            order = np.argsort(codes, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[codes >> np.uint64(44)] = True
            self.tables.append((codes[order], owner[order], at[order], seen))

    def _codes(self, ids: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
        """The hash of each window; windows that look at an unknown word get one of their own."""
        n = max(0, len(ids) - mask[-1])
        codes, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for place, factor in zip(mask, self.factors):
            part = ids[place:place + n]
            codes += part.astype(np.uint64) * factor
            known &= part > 0
        codes ^= codes >> np.uint64(29)
        codes *= np.uint64(0xBF58476D1CE4E5B9)
        return np.where(known, codes, np.uint64(0))

    def hits(self, ids: np.ndarray, most: int | None = None) -> np.ndarray | None:
        """Distinct (item, where the item would begin) with enough shared hashes.

        None when there are more than ``most`` shared hashes.
        """
        found, total = [], 0
        for mask, (codes, owner, at, seen) in zip(self.masks, self.tables):
            if not len(codes):
                continue
            windows = self._codes(ids, mask)
            places = np.flatnonzero(seen[windows >> np.uint64(44)])
            first = np.searchsorted(codes, windows[places], "left")
            count = np.searchsorted(codes, windows[places], "right") - first
            total += int(count.sum())
            if most is not None and total > most:
                return None
            rows = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(
                np.cumsum(count) - count, count)
            found.append(owner[rows] * len(ids) + np.repeat(places, count) - at[rows])
        pairs, shared = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
        items, begins = np.divmod(pairs, max(1, len(ids)))
        enough = shared >= self.least_hits[items]
        return np.stack([items[enough], begins[enough]], axis=1)

    def overlaps(self, docs: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """(document, item id, first word, words that agree, words of the item), best per pair."""
        longest = max((len(x) for x in self.items), default=0)
        gap = np.zeros(longest + SPAN, np.int32)
        flat = np.concatenate([gap, *[x for d in docs for x in (d, gap)]])
        starts = np.cumsum([len(gap), *[len(d) + len(gap) for d in docs]])[:-1]
        hits = self.hits(flat, MAX_HITS if len(docs) > 1 else None)
        if hits is None:
            half = len(docs) // 2
            return self.overlaps(docs[:half]) + [
                (doc + half, *rest) for doc, *rest in self.overlaps(docs[half:])]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for item, begin in hits:
            words = self.items[item]
            same = flat[begin:begin + len(words)] == words
            agree = int(same.sum())
            if agree >= max(MIN_ITEM_WORDS, MIN_SHARE * len(words)) or _has_stretch(same):
                doc = int(np.searchsorted(starts, begin + len(words) - 1, "right")) - 1
                best[doc, item] = max(best.get((doc, item), (0, 0)), (agree, -int(begin - starts[doc])))
        return [(doc, self.names[item], -at, agree, len(self.items[item]))
                for (doc, item), (agree, at) in best.items()]


def _least_hits(n_words: int) -> int:
    """How many hashes any held item of this length shares with the document at least.

    With k of n words agreeing, the spans of the k - 2 successive threes add up to
    2 (n - 1) at most. A three that no mask fits spans 5 or more, any other 2 or more,
    which bounds how many fit. The same holds for 13 of 15 words. Short items share
    the one hash of all their words.
    """
    if n_words < SPAN:
        return 1

    def bound(agree: int, words: int) -> int:
        return -((2 * (words - 1) - 5 * (agree - 2)) // 3)
    half = bound(max(MIN_ITEM_WORDS, math.ceil(MIN_SHARE * n_words)), n_words)
    return max(1, min(half, bound(STRETCH_AGREE, STRETCH_WORDS)))


def _has_stretch(same: np.ndarray) -> bool:
    """Whether enough of some ``STRETCH_WORDS`` successive words agree."""
    upto = np.concatenate([[0], np.cumsum(same)])
    return bool((upto[STRETCH_WORDS:] - upto[:-STRETCH_WORDS] >= STRETCH_AGREE).any())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, first_word, n_agree, item_words.

    An item counts as held when at least half of its words, and five, stand in the
    document at the same distances, or when 13 of any 15 successive words do: a long
    item leaks by a passage of it too. ``n_agree`` counts over the whole item;
    ``first_word`` is where it would begin, below 0 when its start is missing.
    Case and punctuation around words are ignored.
    No item of eight words or more is missed. Items of five to seven must agree in full; shorter ones cannot be told
    from ordinary prose and match nothing. Items of equal text go by their smallest
    id. Documents without an id are searched too; null texts hold nothing.

    The benchmark goes to every task in blocks of about ``BLOCK_CHARACTERS``; each
    block is one pass over the documents, so a benchmark of any size is searched.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_CHARACTERS
    block = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    out = None
    for b in range(n_blocks):
        items = benchmark.where("text IS NOT NULL").where(block == b) \
            .groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(i) for i in items]))
        found = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            lambda batches, index=index: _search(batches, index.value),
            "doc_id long, item_id long, first_word long, n_agree long, item_words long")
        out = found if out is None else out.unionByName(found)
    return out


def _search(batches: Iterator[pd.DataFrame], index: ItemIndex) -> Iterator[pd.DataFrame]:
    ids = _WordIds(index.words)
    for whole in batches:
        for first in range(0, len(whole), 512):
            batch = whole.iloc[first:first + 512]
            docs = []
            for text in batch["text"]:
                words = (text or "").lower().split()
                found = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
                docs.append(found[found >= 0])
            if len(ids) > CACHED_WORDS:
                ids.clear()
            rows = index.overlaps(docs)
            names = batch["doc_id"].to_numpy()
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(names[r[0]]) else int(names[r[0]]) for r in rows], "Int64"),
                **{c: np.array([r[i] for r in rows], np.int64) for i, c in enumerate(
                    ("item_id", "first_word", "n_agree", "item_words"), start=1)}})


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged.

    Decided per doc_id: rows that share an id with a leaking row go with it.
    Rows without an id stay.
    """
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any document, with where and how far they agree."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
