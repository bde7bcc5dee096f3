"""Prepare a corpus for training: filter, remove copies, mask secrets and batch.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where
``docs`` is what the step before kept and ``root`` the folder of tables, and
returns a DataFrame; all but the last return the columns of ``documents``.

A null text counts as empty and is never toxic; of all empty texts one stays.
Of equal texts the longest stays, then the one with the smallest id, and of near
copies the one with the smallest id. An empty table passes through all stages.
Columns besides ``doc_id`` and ``text`` are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import exact_dedup, ngram_join, secret_scan, toxicity
from cadence.llm.common import read_table, written
from cadence.llm.queries import TOXIC, token_batches, training_lexicon
from cadence.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = toxicity.score_toxicity(docs, training_lexicon(docs, spark, root))
    return scored.where(F.col("score") < TOXIC).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a Jaccard similarity of 0.8 or more.

    Rows that share an id, or have none, all stay: which of them a link belongs to cannot be told.
    """
    groups = ngram_join.near_copies(docs, words=5, percent=80).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    return docs.join(groups.where("rows = 1 and doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mask in place of passwords, tokens and keys."""
    masked = secret_scan.mask_secrets(docs, new_output_dir(spark, "secrets"))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def batch_by_length(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its place in a batch of texts with a similar number of tokens."""
    return token_batches(docs, with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("batches", batch_by_length),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
