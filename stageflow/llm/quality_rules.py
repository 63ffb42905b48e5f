"""Document quality rules kept as a ledger of failure bits.

``ledger`` evaluates every rule once per document and stores what it measured
and one failure bit per rule. Policies are versioned sets of rules; applying
one, or asking what a document set would look like without one of its rules,
only reads the bits, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.text import BLANKS, let, window_hashes, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Each rule fails a document when its condition over the measurements holds.
# A rule's place in this list is its bit; new rules are appended.
RULES: list[tuple[str, str]] = [
    ("too_short", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 40 * n_lines"),
    ("stutter", "100 * n_same_neighbours > 30 * n_words"),
]


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules that a kept document must not fail."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
        return sum(bits[r] for r in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_windows"))
STRICT = Policy("strict", 1, tuple(name for name, _ in RULES))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice in the array."""
    def count(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        marked = F.transform(ordered, lambda w, i: F.when(
            F.coalesce((F.get(ordered, i - 1)["h"] == w["h"]), F.lit(False))
            | F.coalesce((F.get(ordered, i + 1)["h"] == w["h"]), F.lit(False)), w["at"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    ordered = F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")) \
        .otherwise(let(ordered, lambda o: let(repeated(o), count)))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document, beside its other columns.

    Adds n_words, word_chars, n_symbols, n_lines (lines that hold a word),
    n_dup_lines, n_repeat_words, n_same_neighbours and failure_bits; columns of
    ``docs`` with these names are replaced. Null and blank texts measure 0
    everywhere and fail ``too_short``. An empty table gives an empty ledger.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.btrim(s, F.lit(BLANKS))) > 0)
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    read = docs.withColumn("__hashes", hashes).withColumn("__lines", lines)
    measured = read.withColumns({
        "n_words": F.size("__hashes").cast("bigint"),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_repeat_words": let(window_hashes(F.col("__hashes"), WINDOW), _covered),
        "n_same_neighbours": let(F.col("__hashes"), lambda h: F.size(F.filter(
            h, lambda x, i: x.eqNullSafe(F.get(h, i - 1))))).cast("bigint"),
    }).drop("__hashes", "__lines")
    bits = sum((F.when(F.expr(f"coalesce({rule}, false)"), F.lit(1 << i)).otherwise(0)
                for i, (_, rule) in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failure_bits", bits.cast("bigint"))


def passes(policy: Policy, bits: Column | None = None) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    bits = F.col("failure_bits") if bits is None else bits
    return bits.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that fail nothing else.

    The second figure is what dropping the rule would bring back. The ledger is
    first counted by its distinct bit patterns, of which there are few.
    """
    patterns = rows.groupBy("failure_bits").agg(F.count("*").alias("n"))
    bits = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in policy.rules]
    sums = [F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"{kind}_{name}")
            for name, bit in bits for kind, cond in (
                ("fails", F.col("failure_bits").bitwiseAND(F.lit(bit)) != 0),
                ("only", F.col("failure_bits").bitwiseAND(F.lit(policy.mask)) == bit))]
    return patterns.agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"fails_{name}").alias("n_failed"),
                 F.col(f"only_{name}").alias("n_failed_only_this")) for name, _ in bits])))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements and verdicts of all documents under the strict policy."""
    rows = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~passes(BASE)).alias("base_failed"),
                       passes(STRICT).alias("kept"), "failure_bits")
