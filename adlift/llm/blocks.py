"""Cut a corpus into blocks of some megabytes of text.

A block is the unit that one task holds in memory, so its size is fixed and
the number of blocks grows with the corpus. The column ``_block`` says where
a document belongs.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: What a row takes besides its text, so that many empty texts fill blocks too.
ROW_BYTES = 64
#: Marks per block that place the cuts between ordered blocks.
MARKS = 256


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    total = docs.agg(F.sum(_size(text))).first()[0]
    return max(1, math.ceil((total or 0) / block_bytes))


def hashed_blocks(docs: DataFrame, key: str, count: int) -> DataFrame:
    """Blocks by hash of ``key``: any documents together, in even numbers."""
    return docs.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(count)))


def ordered_blocks(docs: DataFrame, key: str, count: int, text: str = "text") -> DataFrame:
    """Blocks in the order of a numeric ``key``, of about equal size in bytes.

    All of one block's keys come before the next block's, and rows with equal
    keys share a block. Rows with a null key are in block 0. Every text leaves
    a mark per so many bytes, short texts by chance of their key's hash, and the
    cuts are approximate quantiles of the marks; so a run of long texts is cut
    as finely as its bytes demand.
    """
    cuts = []
    if count > 1:
        step = max(1, (docs.agg(F.sum(_size(text))).first()[0] or 0) // (count * MARKS))
        marks = F.floor((_size(text) + F.pmod(F.xxhash64(key), F.lit(step))) / step).cast("int")
        marked = docs.select(F.col(key).cast("double").alias("at"), marks.alias("marks")).where("marks > 0")
        found = marked.select("at", F.explode(F.sequence(F.lit(1), "marks"))).approxQuantile(
            "at", [i / count for i in range(1, count)], 0.25 / count)
        cuts = sorted({float(x) for x in found})
    if not cuts:
        return docs.withColumn("_block", F.lit(0).cast("long"))
    put = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol="_block", handleInvalid="keep")
    blocks = put.transform(docs.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(-math.inf))))
    return blocks.withColumn("_block", F.col("_block").cast("long")).drop("_key")
