"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Patterns find assignments, access keys and long hex runs. Other long runs of key
characters are judged by two first-order Markov models of characters, one of
random strings and one of ordinary identifiers: the log-likelihood ratio of a
run decides. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.text import let, running, words

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Kind, pattern, group whose length counts, least length. Short assignments must be
# matched before they are dropped, as they use up the text that they cover.
PATTERNS = [("assign", ASSIGN, 1, 6), ("access", "(AKIA[A-Z0-9]{16,})", 1, 20),
            ("hex", "([0-9a-f]{24,})", 1, 24)]
RANDOM_KIND = "random"
KEY_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MIN_RANDOM_LENGTH = 20
RANDOM_RUN = rf"([A-Za-z0-9+/_=-]{{{MIN_RANDOM_LENGTH},}})"
TRAINING_DOCUMENTS = 100
PRIOR = 10.0
MASK = "[SECRET]"


@dataclass(frozen=True)
class MarkovModel:
    """Log-likelihood ratio of each character pair, random against ordinary."""

    ratios: tuple[float, ...]
    least_ratio: float = 10.0

    def score(self, run: Column) -> Column:
        """Summed log ratio of a run of key characters; above 0 it looks random."""
        width = len(KEY_CHARACTERS)
        table = F.split(F.lit(",".join(f"{x:.3f}" for x in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c) - 1)
        return let(codes, lambda a: F.aggregate(
            F.transform(a, lambda c, i: F.when((i > 0) & (c >= 0), F.get(
                table, F.get(a, i - 1) * width + c))),
            F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))))


def train_model(samples: DataFrame) -> MarkovModel:
    """Fits both character models from labelled samples (sample string, is_secret boolean).

    Pairs are counted in Spark; at most one row per label and pair of key
    characters reaches the caller. Pairs that a model hardly saw fall back on how
    common their second character is. Null samples are ignored; without samples
    every ratio is 0 and nothing is flagged.
    """
    codes = F.transform(F.split("sample", ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c) - 1)
    pairs = samples.where("sample IS NOT NULL AND is_secret IS NOT NULL").select(
        "is_secret", codes.alias("c")).select("is_secret", F.explode(F.transform(
            F.filter(F.transform("c", lambda x, i: F.struct(
                F.get("c", i - 1).alias("a"), x.alias("b"))),
                lambda p: (p["a"] >= 0) & (p["b"] >= 0)), lambda p: p)).alias("p"))
    width = len(KEY_CHARACTERS)
    counts = {True: [0] * width * width, False: [0] * width * width}
    for row in pairs.groupBy("is_secret", "p").count().collect():
        counts[row["is_secret"]][row["p"]["a"] * width + row["p"]["b"]] += row["count"]

    def logs(table: list[int]) -> list[float]:
        firsts = [sum(table[a * width:(a + 1) * width]) for a in range(width)]
        seconds = [(sum(table[b::width]) + 1) / (sum(table) + width) for b in range(width)]
        return [math.log((n + PRIOR * seconds[i % width]) / (firsts[i // width] + PRIOR))
                for i, n in enumerate(table)]
    return MarkovModel(tuple(r - o for r, o in zip(logs(counts[True]), logs(counts[False]))))


def labelled_samples(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Labelled samples from the words of at most ``max_documents`` documents.

    Ordinary samples are the words themselves, and words joined as identifiers
    are (snake_case, camelCase, numbered), and one character repeated, as in drawn
    lines. Random samples are Base64 and hex digests of the same words. Documents
    are taken by the hash of their id.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    picked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    plain = F.filter(words(F.col("text")), lambda w: w.rlike("^[A-Za-z]{2,}[.,]?$"))
    pairs = picked.select(F.transform(plain, lambda w: F.rtrim(w, F.lit(".,"))).alias("w")) \
        .select(F.explode(F.transform("w", lambda w, i: F.struct(
            w.alias("a"), F.coalesce(F.get("w", i + 1), w).alias("b")))).alias("p")) \
        .select("p.a", "p.b").distinct()
    digest = F.sha2(F.concat_ws(" ", "a", "b"), 512)
    filler = F.repeat(F.substring(F.lit(KEY_CHARACTERS), F.pmod(
        F.xxhash64("a", "b"), F.lit(len(KEY_CHARACTERS))).cast("int") + 1, F.lit(1)), F.lit(12))
    return pairs.select(F.inline(F.array(*[
        F.struct(s.alias("sample"), F.lit(label).alias("is_secret")) for s, label in (
            (F.col("a"), False), (F.concat_ws("_", F.lower("a"), F.lower("b")), False),
            (F.concat(F.lower("a"), F.initcap("b")), False),
            (F.concat_ws("-", F.col("a"), F.pmod(F.xxhash64("a"), F.lit(100)).cast("string")), False),
            (filler, False), (F.base64(F.unhex(digest)), True), (digest, True))])))


def _found(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """Spans of a pattern's matches whose group has ``least`` characters or more.

    Matches and the gaps between them give the offsets, in code points.
    """
    def spans(hits: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda g: F.length(g).cast("bigint"))
        steps = F.transform(hits, lambda h, i: F.get(gaps, i) + F.length(h))
        counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return let(F.struct(running(steps, lambda a, b: a + b).alias("ends"),
                            counted.alias("values")),
                   lambda s: F.filter(F.transform(hits, lambda h, i: F.struct(
                       (F.get(s["ends"], i) - F.length(h)).alias("start"), F.lit(order).alias("rank"),
                       F.lit(kind).alias("kind"), F.get(s["ends"], i).alias("end"),
                       F.get(s["values"], i).alias("value"))),
                       lambda x: F.length(x["value"]) >= least))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda hits: F.when(F.exists(hits, lambda h: F.length(h) >= least), spans(hits))
               .otherwise(none))


def _outside(run: Column, spans: Column) -> Column:
    """The stretches of a run that no span covers, where they are long enough to judge."""
    def stretches(hits: Column, ends: Column) -> Column:
        edges = F.concat(F.transform(hits, lambda h: h["start"]), F.array(run["end"]))
        gaps = F.transform(edges, lambda edge, i: F.struct(
            F.greatest(run["start"], F.get(ends, i - 1)).alias("start"), edge.alias("end")))
        return F.transform(
            F.filter(gaps, lambda g: g["end"] - g["start"] >= MIN_RANDOM_LENGTH),
            lambda g: F.struct(
                g["start"].alias("start"), run["rank"].alias("rank"), run["kind"].alias("kind"),
                g["end"].alias("end"), F.substring(
                    run["value"], (g["start"] - run["start"] + 1).cast("int"),
                    (g["end"] - g["start"]).cast("int")).alias("value")))
    hits = F.sort_array(F.filter(spans, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"])))
    return let(hits, lambda h: F.when(F.size(h) == 0, F.array(run)).otherwise(let(
        running(F.transform(h, lambda x: x["end"]), lambda a, b: F.greatest(a, b)),
        lambda ends: stretches(h, ends))))


def with_secrets(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Adds ``secrets``: every span found, by start and then kind.

    A span has start and end (code points, end exclusive), rank and kind, and
    the value found. What a pattern's span covers is not reported again; the rest of
    such a run is judged by itself. Null and empty texts have none; a column named
    secrets is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_found(text, pattern, group, least, kind, i)
                      for i, (kind, pattern, group, least) in enumerate(PATTERNS)])
    runs = _found(text, RANDOM_RUN, 1, MIN_RANDOM_LENGTH, RANDOM_KIND, len(PATTERNS))
    fresh = F.filter(F.flatten(F.transform("__runs", lambda r: _outside(r, F.col("__base")))),
                     lambda r: model.score(r["value"]) > model.least_ratio)
    return docs.withColumn("__base", base).withColumn("__runs", runs) \
        .withColumn("secrets", F.sort_array(F.concat("__base", fresh))).drop("__base", "__runs")


def redact(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    def rebuilt(s: Column) -> Column:
        ends = running(F.transform(s, lambda x: x["end"]), lambda a, b: F.greatest(a, b))

        def piece(x: Column, i: Column, ends: Column) -> Column:
            before = F.when(i == 0, F.lit(0)).otherwise(F.get(ends, i - 1)).cast("int")
            start = x["start"].cast("int")
            return F.when((i > 0) & (start < before), F.lit("")).otherwise(
                F.concat(F.substring(text, before + 1, start - before), F.lit(mask)))
        return let(ends, lambda e: F.concat(
            F.array_join(F.transform(s, lambda x, i: piece(x, i, e)), ""),
            F.substring(text, F.element_at(e, -1).cast("int") + 1, F.length(text))))
    return let(secrets, lambda s: F.when(F.size(s) > 0, rebuilt(s)).otherwise(text))


def redact_documents(docs: DataFrame, model: MarkovModel | None = None) -> DataFrame:
    """Documents with every secret masked; texts without one stay as they are.

    Columns and rows are kept; n_chars, where present, follows the new text.
    """
    model = model or train_model(labelled_samples(docs))
    own = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    out = with_secrets(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text"), model) \
        .withColumn("masked", redact(F.col("text"), F.col("secrets")))
    for i, c in enumerate(docs.columns):
        if c == "text":
            own[i] = F.col("masked").alias(c)
        elif c == "n_chars":
            own[i] = F.when(F.size("secrets") > 0, F.length("masked")).otherwise(F.col("doc.n_chars")) \
                .cast(docs.schema[c].dataType).alias(c)
    return out.select(own)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and offsets of the secrets in every document.

    n_assign, n_access, n_hex and base_sha256 cover the patterns, ``spans`` also
    what the Markov models add; offsets are written kind:start:end.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, train_model(labelled_samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("secrets")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM_KIND)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
