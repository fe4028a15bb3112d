"""Group documents whose sets of word shingles are nearly equal.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least ``SIMILARITY``; groups are the connected components.

1. Every set gets a sketch of ``SLOTS`` values by fast similarity sketching: in
   each round every shingle is thrown into one slot at random, and a slot keeps
   the smallest value of the first round that reached it. Large sets fill all
   slots in a round or two. From round ``SLOTS`` on, round ``SLOTS + i`` throws
   into slot ``i`` only, so that the smallest set fills every slot too. Slots of
   two sketches agree with a probability equal to the similarity, concentrated
   as if the slots were independent.
2. Sets that agree on all slots of one of ``BANDS`` bands are candidates. At
   the similarity limit a pair is missed with a probability of 4 in a million.
3. Candidates are compared on their full sets. First each member of a band's
   bucket is compared with the bucket's smallest member; that joins most large
   groups without listing their pairs. Then only pairs in one bucket whose
   groups still differ are compared, so no link between groups is lost.

Equal sets are one node throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.llm.components import connected_components
from adlift.llm.tokens import inside, join_hashes, mix, slices, split_words, window_hashes
from adlift.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 64, 6
#: The bands take the first half of the slots; the whole sketch, at two bits a slot, screens candidates.
SLOTS = 768
#: Differing slots above which a similarity of 0.75 is ruled out: 4.5 standard deviations over the mean of 144.
MOST_APART = 193
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.arange(1, 2 * SLOTS + 1, dtype=np.uint64) * _STEP
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, first = words.hashes(), words.first
    count = np.diff(first)
    size = np.where(count < SHINGLE_WORDS, np.minimum(count, 1), count - SHINGLE_WORDS + 1)
    begin = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(begin[-1], np.uint64)
    out[np.repeat(count >= SHINGLE_WORDS, size)] = window_hashes(hashes, SHINGLE_WORDS)[inside(first, SHINGLE_WORDS)]
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == width)
        if len(short):
            out[begin[short]] = mix(window_hashes(hashes, width)[first[short]] + np.uint64(width))
    for a, b in zip(begin, begin[1:]):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[begin[:-1][size > 0]] = True
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[begin]


def similarity_sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values per set; rows of empty sets stay unfilled."""
    sets = len(first) - 1
    slots = np.full(sets * SLOTS, _EMPTY)
    table = slots.reshape(sets, SLOTS)
    owner, value = np.repeat(np.arange(sets), np.diff(first)), shingles
    for turn in range(2 * SLOTS):
        thrown = mix(value + _TURNS[turn])
        slot = ((thrown >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64) if turn < SLOTS else turn - SLOTS
        np.minimum.at(slots, owner * SLOTS + slot, (np.uint64(turn) << np.uint64(53)) | (thrown & np.uint64((1 << 53) - 1)))
        open_sets = np.unique(owner)
        unfilled = np.zeros(sets, bool)
        unfilled[open_sets] = (table[open_sets] == _EMPTY).any(axis=1)
        rest = unfilled[owner]
        owner, value = owner[rest], value[rest]
        if not len(owner):
            break
    return table


def _sketch_rows(batches: Iterator[pa.RecordBatch], key: str, text: str) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, text):
        shingles, first = shingle_sets(part.column(text))
        size = np.diff(first)
        table = similarity_sketches(shingles, first)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(size), BANDS))
        for row in range(ROWS):
            band = join_hashes(band, table[:, row:BANDS * ROWS:ROWS])
        mixed = mix(table)
        bits = np.concatenate([np.packbits((mixed >> np.uint64(i)).astype(np.uint8) & 1, axis=1) for i in (0, 1)],
                              axis=1).view(np.int64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ _STEP), dtype=np.uint64)])
        digest = np.stack([total[first[1:]] - total[first[:-1]], other[first[1:]] - other[first[:-1]]], axis=1)
        rows = np.arange(len(size) + 1, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({
            key: part.column(key), "n_shingles": pa.array(size, pa.int64()),
            "digest_a": digest[:, 0].view(np.int64), "digest_b": digest[:, 1].copy().view(np.int64),
            "bits": pa.ListArray.from_arrays(rows * bits.shape[1], bits.ravel()),
            "bands": pa.ListArray.from_arrays(rows * BANDS, np.ascontiguousarray(band).view(np.int64).ravel())})


def _may_be_similar(a: str, b: str) -> Column:
    """Rule out pairs by their sizes and by their sketches, slot by slot."""
    size_a, size_b, words = F.col(f"{a}.n"), F.col(f"{b}.n"), SLOTS // 64

    def differ(i: int) -> Column:
        return F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])

    apart = sum((F.bit_count(differ(i).bitwiseOR(differ(i + words))) for i in range(words)), F.lit(0))
    return (100 * F.least(size_a, size_b) >= 100 * SIMILARITY * F.greatest(size_a, size_b)) & (apart <= MOST_APART)


def _short(band: Column) -> Column:
    return band.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _first_shared_band(a: str, b: str) -> Column:
    """The first band on which two documents agree, to count each pair once."""
    same = F.zip_with(f"{a}.bands", f"{b}.bands", lambda x, y: x == y)
    return F.get(F.col(f"{a}.bands"), F.array_position(same, True).cast("int") - 1)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b``, with their other columns, whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(100 * shared >= 100 * SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select(pairs.columns))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the document's group and ``kept``
    is true for the document that has it. Null and blank texts have no
    shingles, are alone in their group and are kept. Rows with equal keys count
    as one document and stay together. A row with a null key never names a
    group: it is kept only if its group has no key at all.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = docs.mapInArrow(
        lambda batches: _sketch_rows(batches, "id", "text"),
        f"id {kind}, n_shingles long, digest_a long, digest_b long, bits array<long>, bands array<long>").checkpoint()

    same = Window.partitionBy("digest_a", "digest_b", "n_shingles").orderBy("id")
    distinct = (sketched.where("n_shingles > 0 and id is not null").withColumn("place", F.row_number().over(same))
                .where("place = 1").drop("place"))
    banded = distinct.select(F.explode("bands").alias("band"), "id")
    crowded = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub")).where("size > 1")
    crowded = banded.join(crowded.select("band", "hub"), "band").checkpoint()
    involved = crowded.select("id").distinct().checkpoint()
    known = (distinct.join(involved, "id").select("id", F.struct(
        F.col("n_shingles").alias("n"), "bits", F.transform("bands", _short).alias("bands")).alias("sketch"))
             .checkpoint())

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, first = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "shingles": pa.ListArray.from_arrays(first.astype(np.int32), shingles.view(np.int64))})

    sets = docs.join(involved, "id").mapInArrow(sets_of, f"id {kind}, shingles array<long>").checkpoint()

    one, two = (known.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    with_hub = crowded.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = with_hub.join(one, "a").join(two, "b").where(_may_be_similar("sketch_a", "sketch_b"))
    links = _confirmed(likely.select("a", "b"), sets).checkpoint()
    groups = connected_components(links)
    labelled = crowded.join(groups, crowded["id"] == groups["node"], "left").select(
        "band", "id", "hub", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    # Pairs with the hub are settled, so only buckets where others differ among themselves are left.
    # Their sketches are compared in the join itself: unlikely pairs never become rows.
    rest = (labelled.where("id <> hub").join(split.where("least <> most").select("band"), "band")
            .select("band", "id", "component").checkpoint().join(known, "id").select("band", "id", "component", "sketch"))
    first, second = rest.toDF("band", "a", "of_a", "sketch_a"), rest.toDF("band_b", "b", "of_b", "sketch_b")
    pairs = first.join(second, (F.col("band") == F.col("band_b")) & (F.col("of_a") < F.col("of_b"))
                       & _may_be_similar("sketch_a", "sketch_b")
                       & (_short(F.col("band")) == _first_shared_band("sketch_a", "sketch_b"))).select("a", "b", "of_a", "of_b").distinct()
    # These links join whole groups, so the second search is over groups and is often not needed at all.
    between = _confirmed(pairs, sets).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct().checkpoint()

    named = distinct.select("digest_a", "digest_b", "n_shingles", F.col("id").alias("node")).join(groups, "node", "left")
    named = named.select("digest_a", "digest_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    if not between.isEmpty():
        joined = connected_components(between).toDF("component_id", "whole")
        named = named.join(joined, "component_id", "left").withColumn("component_id", F.coalesce("whole", "component_id")).drop("whole")
    found = sketched.select("id", "n_shingles", "digest_a", "digest_b").join(
        named, ["digest_a", "digest_b", "n_shingles"], "left")
    group = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), "n_shingles", group.alias("component_id"),
                        F.col("id").eqNullSafe(group).alias("kept"))
