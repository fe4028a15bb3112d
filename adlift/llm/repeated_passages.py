"""Remove passages that repeat earlier text, word for word.

A passage repeats if a window of ``width`` consecutive words of one document
has the same words as a window that starts earlier: in a document with a
smaller id, or before it in the same document. Every word of such a window is
removed; the first occurrence stays.

Hashing every window of a corpus is wasteful, since almost none repeats. A
difference cover finds the places worth a look: take the positions whose
number, modulo ``PERIOD``, is in ``COVER``. For any two positions i and j some
shift below ``PERIOD`` puts both i and j in the cover, so two equal windows
always share an equal, shorter anchor at cover positions of both. Only anchors
at cover positions are compared across the corpus; where one repeats, the
windows around it are extended to full width and compared exactly by a 64-bit
hash of all their words.

Documents are blocks of consecutive ids (see ``blocks``), so "starts earlier"
is a comparison of block numbers and, within a block, of positions.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from adlift.llm.blocks import block_count, ordered_blocks
from adlift.llm.lookups import REQUEST, answered, read_answers, requests
from adlift.llm.tokens import inside, release_memory, split_words, window_hashes

#: Differences of members of COVER give every remainder modulo PERIOD.
PERIOD, COVER = 7, (0, 1, 3)
ANCHORS, WINDOWS = 0, 1


class Passages:
    """The word windows of one block, in document order."""

    def __init__(self, table: pa.Table, key: str, text: str, width: int):
        order = pc.sort_indices(table, sort_keys=[(key, "ascending"), (text, "ascending")], null_placement="at_start")
        self.table, self.width = table.take(order), width
        self.texts = pa.chunked_array(self.table[text], type=pa.string()).combine_chunks()
        words = split_words(self.texts)
        self.first, self.hashes = words.first, words.hashes()

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each anchor: a shorter window at a cover position."""
        width = self.width - PERIOD + 1
        start = inside(self.first, width)
        begin = np.repeat(self.first[:-1], np.maximum(np.diff(self.first) - width + 1, 0))
        start = start[np.isin((start - begin) % PERIOD, COVER)]
        return start, window_hashes(self.hashes, width)[start]

    def candidates(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each full window that holds a repeated anchor."""
        start, anchor = self.anchors()
        _, key = np.unique(anchor, return_inverse=True)
        near = np.zeros(len(self.hashes) + PERIOD + 1, np.int64)
        near[start[read_answers(answers, ANCHORS)[key] > 0] + 1] = 1
        near = np.cumsum(near)
        window = inside(self.first, self.width)
        window = window[near[window + PERIOD] > near[window]]
        return window, window_hashes(self.hashes, self.width)[window]

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """For each word, whether a window over it repeats earlier text."""
        window, hashes = self.candidates(answers)
        _, first, key = np.unique(hashes, return_index=True, return_inverse=True)
        later = (read_answers(answers, WINDOWS)[key] > 0) | (first[key] != np.arange(len(window)))
        edge = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(edge, window[later], 1)
        np.add.at(edge, window[later] + self.width, -1)
        return np.cumsum(edge[:-1]) > 0


def _occurs_twice(group: np.ndarray, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
    return np.bincount(group, counts)[group] > 1


def _occurs_before(group: np.ndarray, _: np.ndarray, block: np.ndarray) -> np.ndarray:
    earliest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, block)
    return earliest[group] < block


def _cut(text: bytes, keep: np.ndarray, separator: bytes | None) -> bytes:
    """The kept words: joined by ``separator``, or with their own white space."""
    words = text.split()
    if separator is not None:
        return separator.join(compress(words, keep))
    out, at = [], 0
    for word, kept in zip(words, keep):
        begin = text.index(word, at)
        out.append(text[at:begin + len(word)] if kept else b"")
        at = begin + len(word)
    return b"".join(out) + text[at:]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20,
                             separator: str | None = None) -> DataFrame:
    """Every document with its repeated passages removed.

    Returns all columns of ``docs``, with ``text`` shortened, and ``n_words``
    and ``n_removed``, which replace columns of those names. ``separator``
    joins the kept words; without it they keep the white space before them,
    and untouched texts stay as they are.

    Null or blank texts have no words and lose none. Texts shorter than
    ``width`` words cannot repeat. Of rows with equal keys, the one with the
    smaller text counts as earlier; a null key comes before all others.
    """
    if width < 2 * PERIOD:
        raise ValueError(f"width must be at least {2 * PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    count = block_count(docs, text)
    blocks = ordered_blocks(docs, key, count, text)
    schema = StructType(docs.schema.fields).add("n_words", LongType()).add("n_removed", LongType())
    joint = None if separator is None else separator.encode()

    def ask_anchors(block: tuple, table: pa.Table) -> pa.Table:
        keys, counts = np.unique(Passages(table, key, text, width).anchors()[1], return_counts=True)
        return requests(block[0].as_py(), keys, count, counts, ANCHORS)

    def ask_windows(block: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.unique(Passages(table, key, text, width).candidates(answers)[1])
        return requests(block[0].as_py(), keys, count, None, WINDOWS)

    def remove(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        passages = Passages(table, key, text, width)
        gone = passages.repeated(answers)
        first = passages.first
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        texts = passages.texts.cast(pa.binary()).to_pylist()
        for i, old in enumerate(texts):
            if old is not None and (n_removed[i] or joint is not None):
                texts[i] = _cut(old, ~gone[first[i]:first[i + 1]], joint)
        out = passages.table.drop_columns(["_block"])
        out = out.set_column(out.column_names.index(text), text, pa.array(texts, pa.binary()).cast(pa.string()))
        out = out.append_column("n_words", pa.array(np.diff(first))).append_column("n_removed", pa.array(n_removed))
        return out.cast(to_arrow_schema(schema))

    grouped = blocks.groupBy("_block")
    anchors = answered(grouped.applyInArrow(ask_anchors, REQUEST), _occurs_twice)
    windows = answered(grouped.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, REQUEST), _occurs_before)
    return grouped.cogroup(anchors.union(windows).groupBy("block")).applyInArrow(remove, schema)


def passage_digest(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many were removed, and a SHA-256 of those
    that stay, joined by single spaces."""
    kept = remove_repeated_passages(docs.select("doc_id", "text"), separator=" ")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
