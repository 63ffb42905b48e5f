"""Column expressions shared by the text operators: words, windows, running values.

A word is a run of characters other than space and U+0009 to U+000D. All
expressions are linear in the text (``running`` nearly so) and run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
RUN_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return let(F.btrim(text, F.lit(BLANKS)),
               lambda t: F.when(F.length(t) > 0, F.split(t, GAP))
               .otherwise(F.array().cast("array<string>")))


def window_hashes(hashes: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` neighbours in an array of word hashes.

    Windows of doubled width are built from pairs, so a window costs about
    log2(width) hashes. Arrays shorter than ``width`` give an empty array.
    """
    def pair(a: Column, b: Column, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, shift + 1, F.greatest(F.size(b) - shift, F.lit(0))),
                          lambda x, y: F.xxhash64(x, y))

    def build(done: Column | None, covered: int, power: Column, span: int) -> Column:
        if width & span:
            done = power if done is None else pair(power, done, span)
            covered += span
        if covered == width:
            return done
        if done is None:
            return let(pair(power, power, span), lambda p: build(None, 0, p, span * 2))
        return let(F.struct(done.alias("d"), pair(power, power, span).alias("p")),
                   lambda s: build(s["d"], covered, s["p"], span * 2))

    return let(hashes, lambda h: F.when(
        F.size(h) >= width, F.slice(build(None, 0, h, 1), 1, F.size(h) - width + 1))
        .otherwise(F.array().cast("array<bigint>")))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running results of an associative ``merge`` over an array of bigint.

    Values are folded in blocks, so that appending to a result array never
    copies more than one block or one value per block.
    """
    def fold(items: Column) -> Column:
        start = F.struct(F.lit(None).cast("bigint").alias("last"),
                         F.array().cast("array<bigint>").alias("all"))

        def step(acc: Column, x: Column) -> Column:
            return let(F.when(acc["last"].isNull(), x).otherwise(merge(acc["last"], x)),
                       lambda v: F.struct(v.alias("last"),
                                          F.concat(acc["all"], F.array(v)).alias("all")))
        return F.aggregate(items, start, step, lambda acc: acc["all"])

    def in_blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN_BLOCK).cast("int"))
        folded = F.transform(starts, lambda b: fold(F.slice(v, b * RUN_BLOCK + 1, RUN_BLOCK)))
        return let(folded, lambda blocks: let(
            fold(F.transform(blocks, lambda b: F.element_at(b, -1))),
            lambda before: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(
                F.transform(b, lambda x: merge(F.get(before, i - 1), x)))))))

    return let(values, lambda v: F.when(F.size(v) > 0, in_blocks(v))
               .otherwise(F.array().cast("array<bigint>")))
