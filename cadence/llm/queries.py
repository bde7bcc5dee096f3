"""Every text operator applied to a folder of tables with its production parameters.

Each function takes the session and the folder and returns the whole result
for ``documents``, ``embeddings`` or ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (embedding_dedup, exact_dedup, fill_middle, ngram_join, packing, secret_scan, sharding,
                         subwords, surrogates, token_files, toxicity, url_rules)
from cadence.llm.common import read_table
from cadence.session import new_output_dir

SHARDS = 24
#: Scores from here on count as toxic.
TOXIC = 0.3
# Hosts with all their subdomains, the start of the path, and the verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_copies(read_table(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings at cosine 0.93 or more."""
    return embedding_dedup.near_vectors(read_table(spark, root, "embeddings"), least=0.93)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.near_copies(read_table(spark, root, "documents"), words=4, percent=85)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the toxicity scores."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def training_lexicon(documents: DataFrame, spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    """The toxicity lexicon learned from all labels that are not held out."""
    labels = read_table(spark, root, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.learn_lexicon(documents, labels)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, training_lexicon(documents, spark, root))
    doc_id = F.col("doc.doc_id")
    return scored.select(doc_id.alias("doc_id"), is_held_out(doc_id).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for the personal data in it.

    ``key`` makes the surrogates secret; without one, each run draws its own.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_entities(documents, key or os.urandom(16).hex())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document, through a ledger of its own."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"), new_output_dir(spark, "secrets"))
    counts = [secret_scan.span_count(F.col("spans"), rank).alias(f"n_{rule.kind}")
              for rank, rule in enumerate(secret_scan.RULES[:3])]
    base = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 24 with nearly equal bytes, and its slot there."""
    return sharding.balanced_shards(read_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_batches(documents: DataFrame, ranks_file: str | None = None, with_text: bool = False) -> DataFrame:
    """Every document's place in a batch of texts with a similar number of tokens.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = packing.count_tokens(documents.select("doc_id", "text"), ranks_file).select("doc.*", "n_tokens")
    return packing.length_batches(counted, length_col="n_tokens", with_text=with_text)


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in length-bucketed batches."""
    return token_batches(read_table(spark, root, "documents"))


def document_subwords(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Digests of the subword ids of every document and of the text decoded from them.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.encode_texts(read_table(spark, root, "documents"), model_file, with_ids=False)


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    found = fill_middle.fill_in_middle(read_table(spark, root, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def document_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where the ids of every document stand in token files written in order of ``doc_id``, and their checksum.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_output_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file, end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False)
