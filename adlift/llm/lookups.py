"""Corpus-wide questions about 64-bit keys, asked by blocks of documents.

Asking for every word window of a corpus one row at a time costs far more in
row overhead than in keys. Here a block (some megabytes of text) sends its
distinct keys once, sorted and packed, to the shards that own them; a shard
merges what all blocks sent and answers each block in the order it asked. A
key that fills the corpus still occurs once per block, so no shard is hot.
The answers are joined to the same block's texts by ``cogroup``.

Shard ``s`` of ``n`` owns the ``s``-th of ``n`` equal ranges of key values.
A block's answers, in shard order, therefore line up with its sorted keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REQUEST = "topic int, shard long, block long, keys binary, counts binary"
ANSWER = "topic int, shard long, block long, answer binary"


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: planes of zeros vanish in shuffle compression."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def requests(block: int, keys: np.ndarray, shards: int, counts: np.ndarray | None = None,
             topic: int = 0) -> pa.Table:
    """One row per shard that owns some of the sorted, distinct ``keys``."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(keys)] if len(keys) else [0]
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[cuts[:-1]] = keys[cuts[:-1]]
    spans = list(zip(cuts, cuts[1:]))
    return pa.table({
        "topic": pa.array([topic] * len(spans), pa.int32()),
        "shard": pa.array([int(shard[a]) for a, _ in spans], pa.int64()),
        "block": pa.array([block] * len(spans), pa.int64()),
        "keys": pa.array([pack(steps[a:b]) for a, b in spans], pa.binary()),
        "counts": pa.array([None if counts is None else pack(counts[a:b]) for a, b in spans], pa.binary())})


def read_requests(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a shard's requests, their counts (or 1) and each request's length."""
    keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = [np.ones(len(k), np.uint64) if c is None else unpack(c)
              for k, c in zip(keys, table["counts"].to_pylist())]
    return np.concatenate(keys), np.concatenate(counts), np.array([len(k) for k in keys])


def answered(asked: DataFrame, rule: Callable[..., np.ndarray]) -> DataFrame:
    """Answer every request.

    ``rule(group, counts, block)`` gets three arrays with one item per key
    and block of a shard: the number of the distinct key, what the block
    counted, and the block. It returns one integer answer per item.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys, counts, lengths = read_requests(table)
        _, group = np.unique(keys, return_inverse=True)
        found = rule(group, counts, np.repeat(table["block"].to_numpy(), lengths))
        cuts = np.cumsum(lengths)[:-1]
        return table.select(["topic", "shard", "block"]).append_column(
            "answer", pa.array([pack(x) for x in np.split(found, cuts)], pa.binary()))

    return asked.groupBy("topic", "shard").applyInArrow(answer, ANSWER)


def read_answers(table: pa.Table, topic: int = 0) -> np.ndarray:
    """A block's answers to one topic, in the order of its sorted keys."""
    rows = sorted((s, a) for t, s, a in zip(*(table[c].to_pylist() for c in ("topic", "shard", "answer"))) if t == topic)
    return np.concatenate([unpack(a) for _, a in rows]) if rows else np.zeros(0, np.uint64)
