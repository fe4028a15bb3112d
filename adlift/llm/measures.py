"""Countable signs of a text's quality, for whole texts in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from adlift.llm.tokens import join_hashes, slices, split_words, window_hashes, inside

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?"))
_SPACE = b" \t\n\v\f\r"

#: n_words; word_chars: code points in words; n_symbols: characters of #*$%&|<>;
#: n_lines: lines with a word; n_dup_lines: those equal to an earlier line;
#: n_repeat_words: words in three-word windows found twice or more in the text;
#: n_upper: letters A-Z; n_marks: exclamation and question marks.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, whether a window over it occurs twice or more in its text."""
    window = inside(first, 3)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.maximum(np.diff(first) - 2, 0))
    _, key, count = np.unique(join_hashes(window_hashes(hashes, 3)[window], text), return_inverse=True, return_counts=True)
    found = window[count[key] > 1]
    repeated = np.zeros(len(hashes), bool)
    for shift in range(3):
        repeated[found + shift] = True
    return repeated


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """One array per measure, with one entry per text; a null text has zeros."""
    words = split_words(texts)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    lines, repeats = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    raw = words.data.tobytes()
    for i, (a, b) in enumerate(zip(words.offset, words.offset[1:])):
        full = [line for line in raw[a:b].split(b"\n") if line.strip(_SPACE)]
        lines[i], repeats[i] = len(full), len(full) - len(set(full))
    data, bounds = words.data, words.offset
    begins = (data & 0xC0) != 0x80
    solid = ~np.isin(data, list(_SPACE))
    return dict(zip(MEASURES, (
        np.diff(words.first), per_text(begins & solid, bounds), per_text(_SYMBOL[data], bounds), lines, repeats,
        per_text(_repeated_words(words.hashes(), words.first), words.first),
        per_text(_UPPER[data], bounds), per_text(_MARK[data], bounds))))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures to every row; columns of those names are replaced."""
    docs = docs.drop(*MEASURES)
    schema = StructType(list(docs.schema.fields))
    for name in MEASURES:
        schema = schema.add(name, LongType())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = measure(part.column(text))
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[x], pa.int64()) for x in MEASURES)],
                                             names=[*part.schema.names, *MEASURES])

    return docs.mapInArrow(add, schema)


def ratio(part: str, whole: str) -> Column:
    """``part`` per ``whole``; 0 where there is nothing."""
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


#: Signs that grow as a text gets worse: one measure per another.
SIGNS = {
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}
