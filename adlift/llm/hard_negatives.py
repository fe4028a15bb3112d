"""Hard negatives for contrastive training, by threshold search.

A search asks for the best rows whose inner product with an anchor lies in a
window. An inverted index over groups of dimensions answers it for a threshold
t: it leaves out those of a row's dimensions whose remaining norm can't bring
any product to t, so weak rows are listed in few dimensions or none. Products
are summed up list by list, and a row is dropped as soon as its sum and the norms
still to come stay below t. Thresholds start high and are lowered only for
anchors whose windows are not full yet, down to a search of all rows.

Anchors are a stated, small part of the rows. They and the rows meet in blocks of
fixed size; each block fills its own windows, and the best of all blocks stay.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.session import shared_dir

#: Vector components per block of rows and of anchors.
ROW_BLOCK, ANCHOR_BLOCK = 1 << 20, 1 << 17
DIMENSIONS = 8
#: Thresholds, as shares of the largest norm in a block; after the last one, all rows are compared.
STEPS = (0.6, 0.45, 0.3, 0.2, 0.1)
EXACT = 2.0**53


class ThresholdIndex:
    """Rows that can have an inner product of at least ``reach`` with a vector of norm 1.

    List ``g`` holds the rows that dimension group ``g`` and those after it could
    still bring there. With ``reach`` None every list holds every row.
    """

    def __init__(self, rows: np.ndarray, reach: float | None):
        self.rows, self.reach = rows, reach
        self.cuts = list(range(0, rows.shape[1], DIMENSIONS))
        norms = np.add.reduceat(rows.astype(float) ** 2, self.cuts, axis=1)
        #: Norm of a row from each group on, with room for rounding.
        self.tails = np.sqrt(np.cumsum(norms[:, ::-1], axis=1)[:, ::-1]).T * (1 + 1e-9) + 1e-9
        self.lists = [np.flatnonzero(tail >= reach) if reach is not None else None for tail in self.tails]

    def search(self, anchor: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Allowed rows that reach the threshold for this anchor, and their products."""
        if self.reach is None:
            live = np.flatnonzero(allowed)
            return live, self.rows[live] @ anchor
        tails = np.sqrt(np.cumsum(np.add.reduceat(anchor.astype(float) ** 2, self.cuts)[::-1])[::-1]) * (1 + 1e-9)
        limit = self.reach * tails[0]
        live = self.lists[0][allowed[self.lists[0]]]
        total = np.zeros(len(live))
        for g, cut in enumerate(self.cuts[:-1]):
            total += self.rows[live, cut:cut + DIMENSIONS] @ anchor[cut:cut + DIMENSIONS]
            stay = total + self.tails[g + 1, live] * tails[g + 1] >= limit - 1e-6 * abs(limit)
            live, total = live[stay], total[stay]
        products = self.rows[live] @ anchor
        return live[products >= limit], products[products >= limit]


def fill_windows(rows: np.ndarray, names: np.ndarray, labels: np.ndarray, anchors: np.ndarray, wanted: list,
                 most: int) -> list[list[tuple[int, int]]]:
    """Best rows per anchor and window, as (row number, product), at most ``most`` each.

    ``wanted`` has per anchor its own name, its label, whether rows must have that
    label or must not, and windows (lowest, highest product), None for no bound.
    Higher products come first, ties by ``names``.
    """
    found = [[[] for _ in windows] for *_, windows in wanted]
    top = float(np.sqrt((rows.astype(float) ** 2).sum(axis=1)).max())
    still = list(range(len(anchors)))
    for step in (*STEPS, None):
        index, unfilled = ThresholdIndex(rows, None if step is None else step * top), []
        for i in still:
            own, label, same, windows = wanted[i]
            limit = -math.inf if step is None else step * top * float(np.sqrt((anchors[i].astype(float) ** 2).sum())) * (1 + 1e-8)
            if all(high is not None and high < limit for _, high in windows) and step is not None:
                unfilled.append(i)
                continue
            live, products = index.search(anchors[i], ((labels == label) == same) & (names[:, 1] != own))
            best = np.lexsort((names[live, 0], -products))
            live, products = live[best], products[best]
            full = True
            for w, (low, high) in enumerate(windows):
                inside = np.flatnonzero((products >= (-math.inf if low is None else low)) & (products <= (math.inf if high is None else high)))
                found[i][w] = [(int(live[j]), int(products[j])) for j in inside[:most]]
                full &= len(inside) >= most or (low is not None and low > limit)
            if not full:
                unfilled.append(i)
        still = unfilled
        if not still:
            break
    return found


def _search(rows: DataFrame, anchors: DataFrame, same: bool, most: int, blocks: tuple[int, int]) -> DataFrame:
    """Best rows for every anchor and window: ``row``, ``window``, ``id``, ``other`` and ``score``."""
    row_blocks, anchor_blocks = blocks
    keys = ["width", "block", "turn"]
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    listed = rows.withColumn("block", deal(row_blocks)).withColumn("turn", spread(anchor_blocks)).select(
        *keys, "id", "row", "label", "v").toDF(*keys, "id", "row", "label", "v")
    asking = anchors.withColumn("turn", deal(anchor_blocks)).withColumn("block", spread(row_blocks)).select(
        *keys, "row", "label", "v", "windows").toDF(*keys, "row", "label", "v", "windows")

    def fill(asking: pa.Table, listed: pa.Table) -> pa.Table:
        out = []
        if asking.num_rows and listed.num_rows:
            ours, theirs = (t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (listed, asking))
            # Doubles are fast and exact below 2**53; beyond that whole numbers are slower but still exact.
            if np.abs(ours).astype(float).sum(axis=1).max() * float(np.abs(theirs.astype(float)).max()) < EXACT:
                ours, theirs = ours.astype(float), theirs.astype(float)
            names = np.column_stack([listed["id"].to_numpy(), listed["row"].to_numpy()])
            wanted = [(row, label, same, [(w["low"], w["high"]) for w in windows])
                      for row, label, windows in zip(*(asking[c].to_pylist() for c in ("row", "label", "windows")))]
            for (row, *_), windows in zip(wanted, fill_windows(ours, names, listed["label"].to_numpy(), theirs, wanted, most)):
                out += [(row, w, int(names[i, 0]), int(names[i, 1]), score) for w, best in enumerate(windows) for i, score in best]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5, TYPES)],
                        names=["row", "window", "id", "other", "score"])

    found = asking.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInArrow(
        fill, "row long, window int, id long, other long, score long")
    order = Window.partitionBy("row", "window").orderBy(F.col("score").desc(), "id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor, its best rows of the same label, and for each of these the hardest useful negatives.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors, so it is exact. Negatives have another
    label and score between ``lowest`` and ``highest`` percent of the positive:
    lower ones teach little, higher ones may be wrongly labelled. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``; pairs without such negatives have no rows.

    ``anchor`` is true for the rows to search for. Rows take no part if key,
    label or vector is null, or a component is null or not finite. Only vectors
    of equal length are compared. Equal scores go by key. Repeated rows are rows
    of their own. Other columns are ignored. Scores must fit 64 bits.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("v"), anchor.alias("anchor"))
    sound = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = (rows.where(sound & F.col("id").isNotNull() & F.col("label").isNotNull())
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))).withColumn("width", F.size("v"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    size, asked = rows.agg(F.sum("width"), F.sum(F.when(F.col("anchor"), F.col("width")))).first()
    blocks = math.ceil((size or 1) / ROW_BLOCK), math.ceil((asked or 1) / ANCHOR_BLOCK)
    anchors = rows.where("anchor")
    everything = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    best = _search(rows, anchors.withColumn("windows", everything), True, positives, blocks)
    best = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best")).checkpoint()
    # Whole scores between two percentages of the positive's.
    window = F.transform("best", lambda p: F.struct(F.ceil(p["score"] * F.lit(lowest) / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
                                                    F.floor(p["score"] * F.lit(highest) / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high")))
    found = _search(rows, anchors.join(best, "row").withColumn("windows", window), False, negatives, blocks)
    names = anchors.select("row", F.col("id").alias("anchor_id")).join(best, "row")
    positive = F.col("best")[F.col("window")]
    return found.withColumnRenamed("id", "negative_id").join(names, "row").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id",
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
