"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder with the other tables. All but the last
return documents with the columns they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.mixing import mix_sources
from adlift.llm.near_duplicates import near_duplicate_groups
from adlift.llm.packing import default_tokenizer, group_count, pack_pieces, token_pieces
from adlift.llm.quality_rules import judge_quality
from adlift.llm.repeated_passages import remove_repeated_passages
from adlift.session import shared_dir


#: Text per packing group. Pieces carry their token ids here, so groups are smaller than for lengths alone.
GROUP_BYTES = 16 << 20

#: Columns that stages read. Others are carried along as one, so their names can't clash with a stage's own.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _carried(docs: DataFrame) -> DataFrame:
    others = [c for c in docs.columns if c not in DOCUMENT]
    return docs.select(*DOCUMENT, F.struct(*others).alias("_others")) if others else docs


def _restored(result: DataFrame, columns: list[str]) -> DataFrame:
    return result.select([F.col(c) if c in DOCUMENT else F.col("_others")[c].alias(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language.

    Null and blank texts have too few words and go. Every row is judged by
    itself, repeated ones too. No documents give none.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _restored(judge_quality(_carried(docs), labels, whole_rows=True).where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id can't be named as copies and stay.
    """
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; drop texts with nothing left."""
    shorter = remove_repeated_passages(_carried(docs)).where("n_removed = 0 or n_removed < n_words")
    return _restored(shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of words.

    A document taken twice is two rows. Documents without words add nothing to
    a mix and are taken as the balance has it.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and their places in full-length sequences.

    Null and blank texts are an end token each. Repeated rows are packed each
    time. No documents give no pieces.
    """
    return pack_pieces(token_pieces(docs, default_tokenizer()), group_count(docs, group_bytes=GROUP_BYTES))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
