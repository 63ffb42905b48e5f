"""Turns raw documents into token ids, dropping or cleaning what must not be trained on.

Each stage takes the session, the documents its predecessor kept and the folder of
input tables. Its result is written as Parquet and read again as the next stage's
documents, so a lost executor never sets the run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageflow.llm.decontaminate import drop_leaks
from stageflow.llm.jaccard_join import keep_one_of_each
from stageflow.llm.secret_scan import redact_documents
from stageflow.llm.toxicity import drop_toxic
from stageflow.llm.unigram_pieces import encode_documents
from stageflow.session import cut_lineage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return redact_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("secrets", secrets), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
