"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words, hashed into buckets. The model adds a weight per
bucket and, through short factor vectors, an interaction per pair of buckets, so
that two words can count for more together than each does alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 22
FACTORS = 4
STEPS = 400
MAX_FEATURES = 4_096
TRAINING_DOCUMENTS = 20_000
CACHED_WORDS = 300_000
WORD = re.compile(r"\w+")


def bucket(word: str) -> int:
    """The bucket of a lower-case word."""
    return zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS


@dataclass
class FactorizationMachine:
    """Weights of the selected buckets: bias, one weight and one vector each."""

    features: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pd.Series, cache: dict[str, int] | None = None) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get the bias alone."""
        cache = {} if cache is None else cache
        docs, cols = [], []
        for i, text in enumerate(texts):
            found = set()
            for word in set(WORD.findall(text.lower())) if text else ():
                at = cache.get(word)
                if at is None:
                    at = cache[word] = self.features.get(bucket(word), -1)
                if at >= 0:
                    found.add(at)
            docs += [i] * len(found)
            cols += found
        if len(cache) > CACHED_WORDS:
            cache.clear()
        return self.predict(np.array(docs, int), np.array(cols, int), len(texts))

    def predict(self, docs: np.ndarray, cols: np.ndarray, n: int) -> np.ndarray:
        z = self.bias + np.bincount(docs, self.weights[cols], n)
        for f in self.factors.T:
            z += 0.5 * (np.bincount(docs, f[cols], n) ** 2 - np.bincount(docs, f[cols] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(labels: np.ndarray, terms: list[np.ndarray], groups: np.ndarray) -> FactorizationMachine:
    """Trains on label, distinct buckets and copy group of each document.

    Documents of one group weigh as much as one. Buckets take part when their
    share among toxic documents clearly differs from that among the others.
    """
    _, inverse, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    weight = 1 / sizes[inverse]
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    names, cols = np.unique(np.concatenate([*terms, np.empty(0, np.uint32)]), return_inverse=True)
    toxic = np.bincount(cols, (weight * labels)[rows], len(names))
    other = np.bincount(cols, (weight * (1 - labels))[rows], len(names))
    n1, n0 = max(weight @ labels, 1e-9), max(weight @ (1 - labels), 1e-9)
    share = (toxic + other + 1) / (n1 + n0 + 2)
    z = (toxic / n1 - other / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    chosen = np.argsort(-np.abs(z), kind="stable")[:MAX_FEATURES]
    chosen = np.sort(chosen[(np.abs(z[chosen]) > 4) & ((toxic + other)[chosen] >= 3)])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[cols] >= 0
    rows, cols, n = rows[keep], place[cols[keep]], len(terms)

    rng = np.random.default_rng(0)
    model = FactorizationMachine({int(names[c]): i for i, c in enumerate(chosen)},
                                 float(np.log((n1 + 1) / (n0 + 9))), np.zeros(len(chosen)),
                                 rng.normal(0, 0.05, (len(chosen), FACTORS)))
    if not len(chosen):
        return model
    weight = weight / weight.sum()
    past = [np.full(1, 1e-8), np.full(len(chosen), 1e-8), np.full((len(chosen), FACTORS), 1e-8)]
    for _ in range(STEPS):
        error = weight * (model.predict(rows, cols, n) - labels)
        each = error[rows]
        by_factor = np.stack([
            np.bincount(cols, each * (np.bincount(rows, f[cols], n)[rows] - f[cols]), len(chosen))
            for f in model.factors.T], axis=1)
        slopes = [error.sum(keepdims=True), np.bincount(cols, each, len(chosen)) + 1e-5 * model.weights,
                  by_factor + 1e-4 * model.factors]
        for total, slope in zip(past, slopes):
            total += slope ** 2
        steps = [0.2 * slope / np.sqrt(total) for total, slope in zip(past, slopes)]
        model.bias -= float(steps[0][0])
        model.weights -= steps[1]
        model.factors -= steps[2]
    return model


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packs a text into its distinct buckets and a key that near copies mostly share."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            words = WORD.findall(text.lower()) if text else []
            buckets = np.unique(np.array([bucket(w) for w in set(words)], np.uint32))
            runs = (" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
            out.append((buckets.tobytes(), min(zlib.crc32(r.encode("utf-8", "replace")) for r in runs)))
        yield pd.DataFrame({"toxic": batch["toxic"], "terms": [o[0] for o in out],
                            "copies": [o[1] for o in out]})


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame,
          max_documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fits the model on at most ``max_documents`` labelled documents outside the held-out part.

    They are taken by the hash of their id. Repeated labels of a document count
    as toxic if any does; null ids and labels are ignored.
    """
    picked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
                          & ~is_held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select("toxic", "text").mapInPandas(_terms, "toxic int, terms binary, copies long").toPandas()
    return fit(rows["toxic"].to_numpy(float), [np.frombuffer(t, np.uint32) for t in rows["terms"]],
               rows["copies"].to_numpy())


def score_of(spark: SparkSession, model: FactorizationMachine, text: Column) -> Column:
    """The score of a text column, 0 to 1, read from the whole text alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, int] = {}
        for texts in batches:
            yield pd.Series(shared.value.scores(texts, cache))
    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their columns unchanged."""
    return docs.where(score_of(docs.sparkSession, train(docs, labels), F.col("text")) < limit)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    score = score_of(spark, train(docs, labels), F.col("text"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
