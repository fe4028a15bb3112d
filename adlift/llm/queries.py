"""The corpus operators applied to whole tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.backoff_model import held_out_scores
from adlift.llm.mixing import mix_sources
from adlift.llm.near_duplicates import near_duplicate_groups
from adlift.llm.near_vectors import near_vector_groups
from adlift.llm.packing import packed_pieces
from adlift.llm.quality_rules import judge_quality
from adlift.llm.repeated_passages import passage_digest
from adlift.llm.site_quality import held_out_quality
from adlift.llm.token_counts import count_tokens
from adlift.llm.toxicity import held_out_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text, its host and its path."""
    return held_out_quality(*(_table(spark, data_dir, name) for name in ("documents", "pages", "labels")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff model of most of them."""
    return held_out_scores(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embedding vectors with nearly equal directions."""
    return near_vector_groups(_table(spark, data_dir, "embeddings"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in fixed-size token sequences."""
    return packed_pieces(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return held_out_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that repeat earlier passages, per document, and a digest of the rest."""
    return passage_digest(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
