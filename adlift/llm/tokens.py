"""Words of whole texts and hashes of word windows, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; text is UTF-8, so this splits at the same places as
the character class ``[^\\x20\\x09-\\x0D]+``. Everything here works on one Arrow
column at a time, inside a task. ``slices`` keeps the arrays small whatever
the record batch size: a slice holds one text or at most ``SLICE_BYTES``.
"""

from __future__ import annotations

import ctypes
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
LONG_WORD = 48

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_FNV_START = np.uint64(0xCBF29CE484222325)
_FNV_PRIME = np.uint64(0x100000001B3)
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * _MIX_B
    x = (x ^ (x >> np.uint64(29))) * _MIX_A
    return x ^ (x >> np.uint64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the sequence ``left`` followed by ``right``; order matters."""
    return mix(left * _MIX_A + right + np.uint64(1))


@dataclass
class Words:
    """All words of a column of texts, in order.

    ``first`` has one entry per text and one more: text ``i`` holds the words
    ``first[i]`` to ``first[i + 1]``. ``start`` and ``end`` are byte positions
    in ``data``, where text ``i`` begins at ``offset[i]``.
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word: FNV-1a, scrambled; xxHash for long words."""
        length = self.end - self.start
        out = np.full(len(length), _FNV_START)
        live = np.arange(len(length))
        for k in range(LONG_WORD):
            live = live[length[live] > k]
            if not len(live):
                break
            out[live] = (out[live] ^ self.data[self.start[live] + k].astype(np.uint64)) * _FNV_PRIME
        for i in np.flatnonzero(length > LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(self.data[self.start[i]:self.end[i]].tobytes())
        return mix(out)

    def bare(self) -> Words:
        """The words without ASCII punctuation at either end; some may be empty."""
        start, end = self.start.copy(), self.end.copy()
        for edge, step in ((start, 1), (end, -1)):
            live = np.arange(len(start))
            while len(live):
                live = live[start[live] < end[live]]
                live = live[_PUNCTUATION[self.data[edge[live] - (step < 0)]]]
                edge[live] += step
        return Words(self.data, self.offset, start, end, self.first)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; a null text has none. ``lower`` folds A-Z only."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offset[0]:offset[-1]]
    offset = offset - offset[0]
    if lower:
        data = _LOWER[data]
    solid = _SOLID[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offset] = True
    before = np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    start = np.flatnonzero(solid & (before | cut[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~solid[1:]
    end = np.flatnonzero(solid & (after | cut[1:])) + 1
    return Words(data, offset, start, end, np.searchsorted(start, offset))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive items, from their item hashes.

    Windows of doubling width are combined, so the cost grows with the
    logarithm of the width. Windows over a text's end are included; see
    ``inside``.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size = hashes, 1
    done, have = None, 0
    while True:
        if width & size:
            done = power if done is None else join_hashes(done[:len(power) - have], power[have:])
            have += size
        if have == width:
            return done[:n]
        power = join_hashes(power[:-size], power[size:])
        size *= 2


def inside(first: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` words that lie within one text."""
    count = np.maximum(np.diff(first) - width + 1, 0)
    begin = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(first[:-1] - begin, count)


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker outlives its task. What the task has freed would otherwise
    stay with the idle worker and add to the executor's memory in later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part has one text or ``limit`` bytes; releases memory after the last."""
    for batch in batches:
        size = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
        part = np.cumsum(size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()
