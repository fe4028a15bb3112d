"""Turns that conversations have in common, as a trie.

A node stands for a sequence of first turns; its members are the conversations
that start with it. Turns become 128-bit ids, and the conversations are sorted
by their ids into shards, so that the members of a node lie side by side. Within
a shard, padded matrices of a few turns are sorted column by column. A mask that
shows where any column so far has changed marks the start of every node, and one
segmented sum per depth and measure adds up the members. A node that reaches
over several shards has a part in each; these few parts are put together last.

Texts are never moved, only their ids and lengths. One conversation's ids (24
bytes a turn) are held in memory, but never all members of a node.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.session import shared_dir

#: Turns and conversations per shard, turns per matrix, and members per row of ``PrefixTrie.ends``.
SHARD, WIDTH, MEMBERS = 500_000, 8, 1000
#: Up to this many nodes that lie in several shards are sent to every task; more are joined by shuffling.
BROADCAST_NODES = 200_000
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
PART = ("shared binary, parent binary, conv_id long, depth long, parent_conv_id long, "
        + ", ".join(f"{m} long" for m in MEASURES) + ", members array<long>")


@dataclass
class PrefixTrie:
    """``nodes`` has one row per node, named by its smallest member and its depth.

    ``n_convs`` counts members, ``n_children`` nodes one turn deeper, ``n_leaves``
    nodes without any in the subtree. ``saved_bytes`` is the text that the
    subtree, the node included, would repeat if every conversation were stored
    alone. ``ends`` lists the members that have no further turn, in ascending
    order, in rows of at most ``MEMBERS``.
    """

    nodes: DataFrame
    ends: DataFrame


class Shard:
    """Conversations sorted by turn ids; shorter ones come before their continuations.

    ``shared`` has the number of turns that a row has in common with the row
    before it, ``before`` and ``after`` those that the first and last row have in
    common with the neighbouring shards (-1 without one).
    """

    def __init__(self, convs: np.ndarray, ids: np.ndarray, sizes: np.ndarray, first: np.ndarray, before: int, after: int):
        self.ids, self.sizes, self.before, self.after = ids, sizes, before, after
        self.first, self.length = first[:-1], np.diff(first)
        order = self._sorted(np.argsort(convs, kind="stable"))
        self.convs, self.first, self.length = convs[order], self.first[order], self.length[order]
        self.shared = self._in_common()

    def _matrix(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """``WIDTH`` turns of each row, three columns a turn; turns past the end are zero."""
        out = np.zeros((WIDTH, 3, len(rows)), np.int64)
        for k in range(WIDTH):
            there = np.flatnonzero(self.length[rows] > depth + k)
            out[k, 0, there] = 1
            out[k, 1:, there] = self.ids[self.first[rows[there]] + depth + k]
        return out

    def _sorted(self, order: np.ndarray) -> np.ndarray:
        """Sort by ids, ties as given. Only rows still tied go on to the next matrix."""
        live, group, depth = np.arange(len(order)), np.zeros(len(order), np.int64), 0
        while len(live):
            matrix = self._matrix(order[live], depth).reshape(3 * WIDTH, -1)
            put = np.lexsort([*matrix[::-1], group])
            order[live], matrix = order[live][put], matrix[:, put]
            starts = np.flatnonzero(np.r_[True, (np.diff(group[put]) != 0) | (np.diff(matrix) != 0).any(axis=0)])
            depth += WIDTH
            count = np.diff(starts, append=len(live))
            open_ = (count > 1) & np.logical_or.reduceat(self.length[order[live]] > depth, starts)
            live, group = live[np.repeat(open_, count)], np.repeat(np.flatnonzero(open_), count[open_])
        return order

    def _in_common(self) -> np.ndarray:
        shared = np.zeros(len(self.convs), np.int64)
        live, depth = np.arange(1, len(shared)), 0
        while len(live):
            a, b = self._matrix(live - 1, depth), self._matrix(live, depth)
            changed = np.logical_or.accumulate((a != b).any(axis=1) | (b[:, 0] == 0))
            shared[live] += (~changed).sum(axis=0)
            live, depth = live[~changed[-1]], depth + WIDTH
        shared[0] = self.before
        return shared

    def _path(self, row: int, turns: int) -> list[bytes]:
        """A digest of the first 0, 1, 2 ... turns of a row, up to ``turns``."""
        digest = hashlib.blake2b(digest_size=16)
        out = [digest.digest()]
        for turn in self.ids[self.first[row]:self.first[row] + max(turns, 0)]:
            digest.update(turn.tobytes())
            out.append(digest.digest())
        return out

    def parts(self) -> Iterator[pa.RecordBatch]:
        """This shard's part of all nodes, deepest first.

        Only nodes with members in other shards have ``shared``. What began in
        an earlier shard is counted there, so parts simply add up.
        """
        convs, n = self.convs, len(self.convs)
        heads, tails = self._path(0, self.before), self._path(n - 1, self.after)
        last_of_leaf = (np.append(self.shared[1:], self.after) < self.length).astype(np.int64)
        saved, begun = np.zeros(n, np.int64), np.zeros(n, np.int64)

        def level(depth: int) -> tuple:
            rows = np.flatnonzero(self.length >= depth)
            new = self.shared[rows] < depth
            cut = np.union1d([0], np.flatnonzero(new))
            name = np.full(len(cut), None, object)
            if self.before >= depth:
                name[0] = heads[depth]
            if self.after >= depth:
                name[-1] = tails[depth]
            return rows, new, cut, name, np.minimum.reduceat(convs[rows], cut)

        here = level(int(self.length.max()))
        for depth in range(int(self.length.max()), -1, -1):
            rows, new, cut, name, least = here
            above, least_above = [None] * len(cut), [None] * len(cut)
            if depth:
                saved[rows] += self.sizes[self.first[rows] + depth - 1] * ~new
                here = level(depth - 1)
                parent = np.searchsorted(here[2], np.searchsorted(here[0], rows[cut]), side="right") - 1
                above, least_above = here[3][parent], here[4][parent]
            sums = [np.diff(cut, append=len(rows)), *(np.add.reduceat(x[rows], cut) for x in (begun, last_of_leaf, saved))]
            yield pa.RecordBatch.from_arrays([
                pa.array(name, pa.binary()), pa.array(above, pa.binary()), pa.array(least), pa.array([depth] * len(cut), pa.int64()),
                pa.array(least_above, pa.int64()), *map(pa.array, sums), pa.nulls(len(cut), pa.list_(pa.int64()))], names=NAMES)
            begun[:] = 0
            begun[rows] = new
            ended = np.flatnonzero(self.length[rows] == depth)
            if len(ended):
                node = np.searchsorted(cut, ended, side="right") - 1
                run = np.flatnonzero(np.diff(node, prepend=-1))
                place = np.arange(len(ended)) - np.repeat(run, np.diff(run, append=len(ended)))
                start = np.flatnonzero(place % MEMBERS == 0)
                members = pa.ListArray.from_arrays(pa.array(np.append(start, len(ended)), pa.int32()), pa.array(convs[rows[ended]]))
                nothing = pa.nulls(len(start), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(name[node[start]], pa.binary()), pa.nulls(len(start), pa.binary()), pa.array(least[node[start]]),
                    pa.array([depth] * len(start), pa.int64()), *[nothing] * (1 + len(MEASURES)), members], names=NAMES)


NAMES = [column.split()[0] for column in PART.split(", ")]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation ``conv_id``, the ``ids`` of its turns (two integers each) and their ``sizes``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    one = F.struct(F.col(turn).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"),
                   F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return ordered.select("conv_id", F.flatten(F.transform("all", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
                          F.transform("all", lambda t: t["size"]).alias("sizes"))


def _neighbours(sharded: DataFrame) -> dict[int, tuple[int, int]]:
    """Per shard, the turns its first and last row share with the shards around it: one small row each."""
    edge = F.struct("ids", "conv_id")
    edges = sharded.groupBy("shard").agg(F.min(edge)["ids"].alias("low"), F.max(edge)["ids"].alias("high"))
    same = F.zip_with("high", F.lead("low").over(Window.orderBy("shard")), lambda a, b: F.coalesce(a == b, F.lit(False)))
    split = F.array_position(same, False)
    shared = F.floor(F.when(split > 0, split - 1).otherwise(F.size(same)) / 2)
    before, out = -1, {}
    for row in edges.select("shard", F.when(same.isNotNull(), shared).otherwise(-1).alias("after")).orderBy("shard").collect():
        out[row.shard] = before, row.after
        before = row.after
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> PrefixTrie:
    """Trie of all conversations, one row of ``turns`` per turn.

    Turns follow each other by number, null first; equal numbers go by role
    and then in a fixed order. A null role or text counts as empty, and a
    repeated row is a turn of its own. ``conversations`` may name more ids,
    which have no turns and are members of the root alone. Rows with a null id
    are left out, other columns ignored. No conversations give no nodes.
    """
    shared_dir(turns.sparkSession)
    sequences = turn_sequences(turns, conversations, key, turn, role, text).checkpoint()
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    sharded = (sequences.repartitionByRange(max(1, math.ceil(total / SHARD)), "ids", "conv_id")
               .withColumn("shard", F.spark_partition_id()).checkpoint())
    around = _neighbours(sharded)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            ids, sizes = (table[c].combine_chunks() for c in ("ids", "sizes"))
            first = np.append(0, np.cumsum(sizes.value_lengths().to_numpy()))
            yield from Shard(table["conv_id"].to_numpy(), ids.flatten().to_numpy().reshape(-1, 2), sizes.flatten().to_numpy(),
                             first, *around[table["shard"][0].as_py()]).parts()

    parts = sharded.mapInArrow(build, PART).checkpoint()
    nodes, ends = parts.where("members is null").drop("members"), parts.where("members is not null")
    whole = (nodes.where("shared is not null").groupBy("shared")
             .agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                  F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(m).alias(m) for m in MEASURES)).checkpoint())
    names = whole.select(F.col("shared").alias("_name"), F.col("conv_id").alias("_least"))
    if whole.count() <= BROADCAST_NODES:
        names = F.broadcast(names)
    nodes = nodes.where("shared is null").unionByName(whole).join(names, F.col("parent") == F.col("_name"), "left").select(
        "conv_id", "depth", F.coalesce("_least", "parent_conv_id").alias("parent_conv_id"), *MEASURES)
    ends = ends.join(names, F.col("shared") == F.col("_name"), "left").select(
        F.coalesce("_least", "conv_id").alias("conv_id"), "depth", "members")
    return PrefixTrie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of its ending members' ids, joined by commas.

    A digest is a chain, so one task takes all rows of a node; it reads them
    one after the other and holds none.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, chain = None, None
        for batch in batches:
            done = []
            for conv, depth, members in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (conv, depth):
                    done += [(*node, chain.hexdigest())] if node else []
                    node, chain = (conv, depth), hashlib.sha256()
                else:
                    chain.update(b",")
                chain.update(",".join(map(str, members)).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, chain.hexdigest())],
                                             names=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("members")[0])
    return ordered.select("conv_id", "depth", "members").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
