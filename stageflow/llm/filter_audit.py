"""How a chain of quality filters interacts: what each removes in every possible order.

Five filters judge each document once. Documents are then counted by the set of
filters they fail, and every order of the filters is worked out from these few
counts, so the corpus is read once and no text is compared with another.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.term_matrix import row_totals, term_matrix

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
# Few words, repeated words, many capitals, symbols, copies of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

# The same audit for DuckDB over views named documents and labels.
FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), measured AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
         length(regexp_replace(text, '[^A-Z]', '', 'g')) AS capitals,
         min(doc_id) OVER (PARTITION BY text) AS first_id
  FROM docs
), failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
          'C': 100 * capitals > 10 * length(text), 'D': regexp_matches(text, '[#$%&*|]'),
          'E': measured.doc_id > first_id} AS f
  FROM measured LEFT JOIN labels ON measured.doc_id = labels.doc_id
), fails AS (
  SELECT part, good, toxic, list_filter(['A', 'B', 'C', 'D', 'E'], lambda x:
    CASE x WHEN 'A' THEN f.A WHEN 'B' THEN f.B WHEN 'C' THEN f.C WHEN 'D' THEN f.D ELSE f.E END) AS fails
  FROM failed
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS l, string_split(filter_order[:step - 1], '') AS earlier
  FROM orders, range(1, 6) r(step)
), counted AS (
  SELECT part, filter_order, step, l,
    count(*) FILTER (NOT list_has_any(fails, earlier) AND NOT list_contains(fails, l)) AS kept,
    count(*) FILTER (NOT list_has_any(fails, earlier) AND list_contains(fails, l)) AS removed,
    count(*) FILTER (list_has_any(fails, earlier) AND list_contains(fails, l)) AS redundant,
    count(*) FILTER (fails = [l]) AS unique_fails,
    count(*) FILTER (good AND NOT list_has_any(fails, earlier) AND list_contains(fails, l)) AS good_lost,
    count(*) FILTER (toxic AND NOT list_has_any(fails, earlier) AND list_contains(fails, l)) AS toxic_lost
  FROM fails, steps GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails,
       good_lost, toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, l) AS BIGINT) AS shapley
FROM counted
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language), digest of the text, and ``fails``: bits of the filters A to D."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text)).alias("C"),
        text.rlike(SYMBOLS).alias("D"), "text")
    rows = row_totals(term_matrix(judged)[0]) \
        .withColumn("A", F.col("n_words") < MIN_WORDS) \
        .withColumn("B", 100 * F.col("n_terms") < MIN_DISTINCT_PERCENT * F.col("n_words"))
    bits = sum(F.col(name).cast("int") * (1 << FILTERS.index(name)) for name in "ABCD")
    return rows.select("doc_id", "part", "digest", bits.alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of each order, per language.

    Takes docs (doc_id, text, lang) and labels (doc_id, quality, toxic). Null texts
    count as empty, null languages as an empty name; documents without labels are
    neither good nor toxic. Of documents with equal texts all but one with the smallest
    doc_id are copies. An empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "fails", "good", "toxic"]
    rows = failed_filters(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    by_text = rows.groupBy("digest", *kind).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("id"))
    # Everything counts as a copy first; then the first of each text is moved over.
    first = by_text.groupBy("digest").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*")
    copies = F.col("fails").bitwiseOR(COPY).alias("fails")
    own = ["part", "good", "toxic"]
    counts = by_text.select(*own, copies, "n") \
        .unionByName(first.select(*own, copies, F.lit(-1).alias("n"))) \
        .unionByName(first.select(*own, "fails", F.lit(1).alias("n"))) \
        .groupBy(*kind).agg(F.sum("n").alias("n"))
    return _in_every_order(counts)


def _in_every_order(counts: DataFrame) -> DataFrame:
    """The audit from the number ``n`` of documents of each kind (part, fails, good, toxic)."""
    steps = F.array(*[
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                 F.lit(1 << FILTERS.index(order[i])).alias("own"),
                 F.lit(sum(1 << FILTERS.index(x) for x in order[:i])).alias("earlier"))
        for order in permutations(FILTERS) for i in range(len(order))])
    rows = counts.select("*", F.inline(steps))
    gone = F.col("fails").bitwiseAND(F.col("earlier")) != 0
    fails = F.col("fails").bitwiseAND(F.col("own")) != 0

    def documents(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))
    audited = rows.groupBy("part", "filter_order", "step", "own").agg(
        documents(~gone & ~fails).alias("kept"), documents(~gone & fails).alias("removed"),
        documents(gone & fails).alias("redundant"),
        documents(F.col("fails") == F.col("own")).alias("unique_fails"),
        documents(~gone & fails & F.col("good")).alias("good_lost"),
        documents(~gone & fails & F.col("toxic")).alias("toxic_lost"))
    shares = audited.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return audited.join(shares, ["part", "own"]).drop("own")


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit over all documents."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                 spark.read.parquet(f"{sf_dir}/labels.parquet"))
