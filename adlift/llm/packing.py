"""Pack tokenised documents into as few fixed-size sequences as possible.

Minimum bin slack: sequences are filled one at a time. Each starts with the
longest piece left; a subset-sum over the lengths still available, kept as the
bits of one integer, then finds the combination that leaves the least room
free. The chosen pieces are removed, and the next sequence is filled from what
remains. Only lengths matter, so a combination is repeated for as long as its
pieces last.

Pieces are dealt to groups by hash, and each group is packed in one task. A
group has thousands of sequences and wastes about one, so grouping costs
almost nothing, and its size does not depend on the corpus.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.tokens import release_memory, slices

CAPACITY = 4096
END_ID = 1
GROUP_BYTES = 64 << 20
WORDS_KEPT = 250_000

_LETTERS_THEN_REST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids of words between white space, as little-endian 32-bit bytes.

    For vocabularies that ignore white space and case and keep letters apart
    from other characters. Plain Latin letters go straight to the merge rules;
    every other word goes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = _LETTERS_THEN_REST.fullmatch(text)
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        elif parts:
            letters = text.lower()
            if not letters.isascii():
                letters = self.as_bytes.pre_tokenize_str(letters)[0][0]
            ids = np.array([t.id for t in self.merges.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document and an end id, cut where they exceed ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A
    null or blank text has the end id only. The tokenizer file is read here
    and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = 4 * capacity

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = WordIds(definition), np.array([end_id], "<u4").tobytes()
        for part in slices(batches, text):
            if len(known) > WORDS_KEPT:
                known.clear()
            of, piece, ids = [], [], []
            for i, words in enumerate(part.column(text).cast(pa.binary()).to_pylist()):
                whole = b"".join(map(known.__getitem__, (words or b"").split())) + end
                cuts = range(0, len(whole), width)
                of += [i] * len(cuts)
                piece += range(len(cuts))
                ids += [whole[a:a + width] for a in cuts]
            number = np.array(piece, np.int32)
            yield pa.RecordBatch.from_pydict({
                key: part.column(key).take(pa.array(of, pa.int64())), "piece": number,
                "start": number.astype(np.int64) * capacity,
                "length": np.array([len(x) // 4 for x in ids], np.int64), "ids": pa.array(ids, pa.binary())})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        tokenise, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def fullest(room: int, left: np.ndarray, lengths: list[int]) -> list[int]:
    """Lengths whose sum comes closest to ``room``, using each at most ``left`` times.

    ``reach`` has bit s set if some combination so far has sum s.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        steps.append((length, reach))
        many = min(int(left[length]), room // length)
        size = 1
        while many:
            size = min(size, many)
            reach |= (reach << (length * size)) & mask
            many -= size
            size *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def combinations(lengths: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Fill sequences until no piece is left: the lengths in each, and how often."""
    left = np.bincount(lengths, minlength=capacity + 1)
    available = [int(x) for x in np.flatnonzero(left)[::-1]]
    while available:
        longest = available[0]
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, left, available)]
        left[longest] += 1
        used = np.bincount(chosen, minlength=capacity + 1)
        distinct = sorted(set(chosen))
        times = min(int(left[x] // used[x]) for x in distinct)
        for x in distinct:
            left[x] -= times * used[x]
        available = [x for x in available if left[x]]
        yield chosen, times


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its sequence (from 0) and its offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[order], np.arange(capacity + 2))
    made = 0
    for chosen, times in combinations(lengths, capacity):
        at = 0
        for length in chosen:
            pieces = order[following[length]:following[length] + times]
            following[length] += times
            sequence[pieces] = np.arange(made, made + times)
            offset[pieces] = at
            at += length
        made += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Every length must be from 1 to ``capacity``. Pieces lie in a sequence one
    after the other, from offset 0. Other columns stay as they are; repeated
    rows are packed each time. Sequence numbers are unique, not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = spread.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def pack(group: tuple, table: pa.Table) -> pa.Table:
        release_memory()
        sequence, offset = place(table["length"].to_numpy(), capacity)
        return (table.append_column("sequence_id", pa.array(sequence + (group[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    return spread.groupBy("_group").applyInArrow(pack, schema).drop("_group")


def group_count(docs: DataFrame, text: str = "text", group_bytes: int = GROUP_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length(text))).first()[0]
    return max(1, math.ceil((total or 0) / group_bytes))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, group_count(docs))
