"""Gradient-boosted trees with log loss, grown from histograms.

Feature values become bin numbers. The bins of a few features together make one
code, and blocks of rows hold these codes and the rows' scores so far. To grow a
level of a tree, every partition adds up its residuals per node, feature and bin;
only these sums, whose size doesn't depend on the rows, are brought together to
choose the splits. Residuals are added as whole numbers, so the same rows give
the same trees in whatever order and partitions they come.

A row's way through a tree is looked up instead of followed: each code has a bit
for every split that sends it right, and the bits of all its codes say which leaf
a row reaches.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.session import shared_dir

#: Bins per feature.
BINS = 32
#: Rows per block; a block's columns fit in a core's cache.
BLOCK = 1 << 16
#: Features share a code while their bins have at most this many combinations.
COMBINATIONS = 8192
#: Residuals are kept as whole numbers of 1 / UNIT; a block's sum is then exact in a double.
UNIT = float(1 << 24)
#: The scores are stored after this many trees, so that a lost partition isn't computed from the start.
TREES_PER_CHECKPOINT = 25
#: Sums of more partitions than this are added up in two steps.
DIRECT_PARTITIONS = 500
#: Rows per partition at most, about 100 MB of codes and scores.
PARTITION_ROWS = 1 << 22
#: Leaves are looked up in a table up to this depth; deeper trees would need too large a table.
TABLE_DEPTH = 4
#: The splits of a deeper tree have more than 64 bits.
MOST_DEPTH = 6

#: One level of a tree: per node the feature it splits on and the last bin that goes left.
Level = list[tuple[int, int]]


@dataclass
class Tree:
    """A tree of equal depth everywhere; a node without a split sends all rows left."""

    levels: list[Level]
    leaves: np.ndarray


@dataclass
class BoostedTrees:
    """The fitted trees, their weights included in the leaves, and each feature's total loss reduction."""

    features: list[str]
    thresholds: list[np.ndarray]
    trees: list[Tree]
    reductions: np.ndarray

    def probability(self) -> Column:
        """Probability of label 1, from the feature columns."""
        @F.pandas_udf("double")
        def scored(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            coder = Coder(self.thresholds)
            all_turns = [coder.turns(tree.levels) for tree in self.trees]
            for values in columns:
                codes = coder.codes([v.to_numpy("float64") for v in values]).astype("intp")
                score = np.zeros(codes.shape[1])
                for tree, turns in zip(self.trees, all_turns):
                    score += tree.leaves[_nodes(codes, turns, len(tree.levels))]
                yield pd.Series(1.0 / (1.0 + np.exp(-2.0 * score)))

        return scored(*[F.col(c).cast("double") for c in self.features])


def _cuts(values: np.ndarray, counts: np.ndarray, bins: int = BINS) -> list[float]:
    """Thresholds between sorted distinct values: all of them, or those nearest to equal shares of the rows."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) < bins:
        return middles.tolist()
    share, below, chosen = counts.sum() / bins, np.cumsum(counts), []
    target = share
    for i, middle in enumerate(middles):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(float(middle))
            target += share
    return chosen


def _thresholds(train: DataFrame, features: list[str]) -> tuple[list[np.ndarray], int]:
    """Each feature's thresholds, and the number of rows; a task sees distinct values and their counts, not rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [column.value_counts() for column in batch.columns]
            feature = np.repeat(np.arange(len(found), dtype="int32"), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(feature), *(pa.concat_arrays([x.field(k) for x in found]) for k in (0, 1))],
                                             ["feature", "value", "count"])

    # Counting each batch first leaves few rows to group.
    values = train.select(*[F.col(c).cast("double").alias(c) for c in features])
    counts = (values.mapInArrow(count, "feature int, value double, count long")
              .groupBy("feature", "value").agg(F.sum("count").alias("count")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value")
        return pd.DataFrame({"feature": rows["feature"].iloc[:1], "rows": rows["count"].sum(),
                             "cuts": [_cuts(rows["value"].to_numpy(), rows["count"].to_numpy())]})

    found = {r.feature: r for r in counts.groupBy("feature").applyInPandas(cut, "feature int, rows long, cuts array<double>").collect()}
    return ([np.array(found[i].cuts if i in found else [], "float64") for i in range(len(features))],
            max((r.rows for r in found.values()), default=0))


class Coder:
    """Turns feature values into codes; each code stands for the bins of a few neighbouring features."""

    def __init__(self, thresholds: list[np.ndarray]):
        self.thresholds = thresholds
        self.sizes = [len(cuts) + 1 for cuts in thresholds]
        self.groups: list[list[int]] = [[]]
        for i, size in enumerate(self.sizes):
            if self.groups[-1] and size * math.prod(self.shape(self.groups[-1])) > COMBINATIONS:
                self.groups.append([])
            self.groups[-1].append(i)
        #: Codes per group, and for each group the bins that its codes stand for.
        self.widths = [math.prod(self.shape(group)) for group in self.groups]
        self.bins = [np.unravel_index(np.arange(width), self.shape(group)) for group, width in zip(self.groups, self.widths)]

    def shape(self, group: list[int]) -> tuple[int, ...]:
        return tuple(self.sizes[i] for i in group)

    def codes(self, columns: list[np.ndarray]) -> np.ndarray:
        """One row of codes per group."""
        out = np.zeros((len(self.groups), len(columns[0])), "uint16")
        for code, group in zip(out, self.groups):
            for i in group:
                code *= np.uint16(self.sizes[i])
                code += np.searchsorted(self.thresholds[i], columns[i]).astype("uint16")
        return out

    def turns(self, levels: list[Level]) -> list[np.ndarray]:
        """Per group and code, one bit for every split, from the top: whether it sends the code right."""
        splits = [split for level in levels for split in level]
        kind = np.uint16 if len(levels) <= TABLE_DEPTH else np.uint64
        out = [np.zeros(width, kind) for width in self.widths]
        for turns, group, bins in zip(out, self.groups, self.bins):
            for bit, (feature, last) in enumerate(splits):
                if feature in group:
                    turns |= (bins[group.index(feature)] > last).astype(kind) << kind(bit)
        return out


def _followed(turns: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` that rows with these turns reach."""
    split = np.zeros_like(turns)
    one = turns.dtype.type(1)
    for _ in range(depth):
        split = (split << one) + one + (turns >> split & one)
    return (split - turns.dtype.type((1 << depth) - 1)).astype("intp")


@cache
def _reached(depth: int) -> np.ndarray:
    """:func:`_followed` for all possible turns."""
    return _followed(np.arange(1 << (1 << depth) - 1, dtype="uint16"), depth)


def _nodes(codes: np.ndarray, turns: list[np.ndarray], depth: int) -> np.ndarray:
    """The node at ``depth`` that each row reaches."""
    taken = turns[0][codes[0]]
    for code, more in zip(codes[1:], turns[1:]):
        taken |= more[code]
    return _reached(depth)[taken] if depth <= TABLE_DEPTH else _followed(taken, depth)


def _blocks(train: DataFrame, features: list[str], label: str, coder: Coder, rows: int) -> RDD:
    """The rows as blocks of (codes, label as -1 or 1, score 0, the label as first residual)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list) -> pa.RecordBatch:
            codes, labels = (np.concatenate(x, axis=-1) for x in zip(*parts))
            block = pickle.dumps((codes, labels, np.zeros(len(labels)), (labels * UNIT).astype("int32")), protocol=5)
            return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

        parts, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                *columns, labels = (c.to_numpy(zero_copy_only=False) for c in batch.slice(start, BLOCK).columns)
                if size + len(labels) > BLOCK:
                    yield packed(parts)
                    parts, size = [], 0
                parts.append((coder.codes(columns), (2 * labels - 1).astype("int8")))
                size += len(labels)
        if size:
            yield packed(parts)

    columns = [F.col(c).cast("double").alias(c) for c in features] + [F.col(label).cast("int").alias("_label")]
    # Every pass waits for its slowest core, so each core gets equally many blocks.
    cores = train.sparkSession.sparkContext.defaultParallelism
    blocks = train.select(*columns).mapInArrow(pack, "block binary").repartition(cores * max(1, -(-rows // (cores * PARTITION_ROWS))))
    return blocks.rdd.map(lambda row: pickle.loads(row.block))


def _sums(blocks: Iterator[tuple], levels: list[Level], coder: Coder) -> Iterator[np.ndarray]:
    """Rows and residuals per node below ``levels``, feature and bin."""
    nodes, turns = 1 << len(levels), coder.turns(levels)
    totals = [np.zeros((2, nodes * width), "int64") for width in coder.widths]
    for codes, _, _, residual in blocks:
        codes = codes.astype("intp")
        node = _nodes(codes, turns, len(levels)) if levels else 0
        for code, width, total in zip(codes, coder.widths, totals):
            cell = node * width + code
            total[0] += np.bincount(cell, minlength=total.shape[1])
            total[1] += np.bincount(cell, residual, total.shape[1]).astype("int64")
    out = np.zeros((2, nodes, len(coder.sizes), BINS), "int64")
    for group, total in zip(coder.groups, totals):
        cells = total.reshape(2, nodes, *coder.shape(group))
        for at, i in enumerate(group):
            out[:, :, i, :coder.sizes[i]] = cells.sum(axis=tuple(2 + k for k in range(len(group)) if k != at))
    yield out


def _split(sums: np.ndarray, reductions: np.ndarray) -> tuple[Level, list[float]]:
    """The best split of each node, and the mean residual on either side of it."""
    level, means = [], []
    for rows, residuals in zip(sums[0].astype("float64"), sums[1] / UNIT):
        n, s = rows[0].sum(), residuals[0].sum()
        left_n, left_s = rows.cumsum(axis=1), residuals.cumsum(axis=1)
        right_n, right_s = n - left_n, s - left_s
        possible = (left_n > 0) & (right_n > 0)
        gain = np.where(possible, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1) - s ** 2 / max(n, 1), 0.0)
        feature, last = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, last] > 1e-12 * n:
            reductions[feature] += gain[feature, last]
            level.append((int(feature), int(last)))
            means += [left_s[feature, last] / left_n[feature, last], right_s[feature, last] / right_n[feature, last]]
        else:
            level.append((0, BINS))
            means += [s / max(n, 1)] * 2
    return level, means


def _advance(blocks: Iterator[tuple], tree: Tree, coder: Coder) -> Iterator[tuple]:
    """The blocks with the tree's part in their scores, and what is left to explain."""
    turns = coder.turns(tree.levels)
    for codes, label, score, _ in blocks:
        score = score + tree.leaves[_nodes(codes.astype("intp"), turns, len(tree.levels))]
        residual = 4.0 * label / (1.0 + np.exp(2.0 * label * score))
        yield codes, label, score, np.rint(residual * UNIT).astype("int32")


def fit(train: DataFrame, features: list[str], label: str = "label", trees: int = 100, depth: int = 4,
        rate: float = 0.1) -> BoostedTrees:
    """Fit ``trees`` trees: the first to the labels, each later one to what is left, weighted by ``rate``."""
    shared_dir(train.sparkSession)
    if depth > MOST_DEPTH:
        raise ValueError(f"trees can have at most {MOST_DEPTH} levels, not {depth}")
    thresholds, rows = _thresholds(train, features)
    coder = Coder(thresholds)
    model = BoostedTrees(features, thresholds, [], np.zeros(len(features)))
    state = _blocks(train, features, label, coder, rows).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    steps = 1 if state.getNumPartitions() <= DIRECT_PARTITIONS else 2
    before = None
    try:
        for number in range(trees):
            levels: list[Level] = []
            for _ in range(depth):
                count = partial(_sums, levels=levels, coder=coder)
                level, means = _split(state.mapPartitions(count).treeReduce(np.add, steps), model.reductions)
                levels = [*levels, level]
                if before is not None:
                    before.unpersist()
                    before = None
            tree = Tree(levels, np.array(means) * (rate if number else 1.0))
            model.trees.append(tree)
            if number + 1 < trees:
                before, state = state, state.mapPartitions(partial(_advance, tree=tree, coder=coder)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if (number + 1) % TREES_PER_CHECKPOINT == 0:
                    state.checkpoint()
    finally:
        state.unpersist()
        if before is not None:
            before.unpersist()
    return model
