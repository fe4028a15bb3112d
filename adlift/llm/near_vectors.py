"""Link embedding vectors that point in nearly the same direction.

An inverted file with product quantisation finds the candidates. Coarse centres
divide the vectors into lists. What is left of a vector after its list's centre
is cut into subspaces, each coded by the nearest of ``CODES`` values. A table of
a vector's distances to all codes gives its approximate distance to each listed
vector by look-ups alone. Whatever could reach the limit, given the error of the
codes, is compared again by exact cosine.

Each centre has two lists. The inner one holds the vectors within linking
distance of the centre, and every vector that can have a link there searches it.
So no link in a group of near copies is missed, however many lists the group
fills. The outer list holds the rest. In many dimensions nearly every vector
could have a link there, but links hardly ever lead far; so a vector searches
the outer lists of its ``PROBES`` closest centres. If only one of two linked
vectors searches the other's list, the link counts at both all the same.

A long list is searched in blocks, so that no task holds more than two of them,
however many vectors are alike. Equal vectors are one node that remembers how
many there are. Each block returns link counts and just enough links to connect
what it found, not every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.components import connected_components
from adlift.session import shared_dir

COSINE = 0.95
#: Vectors that fit the centres and codes, those with the smallest hashes; all vectors are indexed.
SAMPLE = 20_000
MOST_LISTS, LIST_SIZE = 1024, 200
SUBSPACES, CODES = 8, 64
PROBES = 16
BLOCK = 4096


def _centres(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spread starting points."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T - 0.5 * np.sum(centres**2, axis=1), axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        size = np.bincount(nearest, minlength=count)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def _apart(centres: np.ndarray, distance: float) -> np.ndarray:
    """Centres without those that are within ``distance`` of an earlier one that stays."""
    kept = centres[:1]
    for centre in centres[1:]:
        if np.min(np.sum((kept - centre) ** 2, axis=1)) > distance**2:
            kept = np.vstack([kept, centre])
    return kept


class VectorIndex:
    """Coarse centres and subspace codes, fitted on a sample of unit vectors.

    Centre ``c`` has the inner list ``2 * c`` and the outer list ``2 * c + 1``.
    """

    def __init__(self, sample: np.ndarray, vectors: int, cosine: float = COSINE):
        #: Distance of two unit vectors that just link, with room for rounding.
        self.reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
        # Vectors that all link lie about reach / sqrt(2) from their middle; more centres there would only split them.
        self.lists = _apart(_centres(sample, max(1, min(MOST_LISTS, len(sample), math.ceil(vectors / LIST_SIZE)))),
                            self.reach / math.sqrt(2))
        rest = sample - self.lists[self.place(sample, 1)[0] // 2]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codes = [_centres(rest[:, part], min(CODES, len(sample))) for part in self.parts]

    def place(self, vectors: np.ndarray, probes: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The list that each vector is in, and all lists that it searches."""
        distance = np.sqrt(np.maximum(
            np.sum(vectors**2, axis=1)[:, None] + np.sum(self.lists**2, axis=1) - 2 * vectors @ self.lists.T, 0))
        closest = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        home = 2 * closest[:, 0] + (distance[np.arange(len(vectors)), closest[:, 0]] > self.reach)
        searched = [np.concatenate([2 * np.flatnonzero(row <= 2 * self.reach), 2 * near + 1])
                    for row, near in zip(distance, closest)]
        return home, searched

    def encode(self, vectors: np.ndarray, number: int) -> np.ndarray:
        """Codes of the vectors of one list."""
        rest = vectors - self.lists[number // 2]
        return np.column_stack([np.argmax(rest[:, part] @ codes.T - 0.5 * np.sum(codes**2, axis=1), axis=1)
                                for part, codes in zip(self.parts, self.codes)])

    def errors(self, vectors: np.ndarray, codes: np.ndarray, number: int) -> np.ndarray:
        """Distance of each vector of one list to what its codes stand for."""
        rest = vectors - self.lists[number // 2]
        return np.sqrt(sum(np.sum((rest[:, part] - values[codes[:, i]]) ** 2, axis=1)
                           for i, (part, values) in enumerate(zip(self.parts, self.codes))))

    def distances(self, searching: np.ndarray, codes: np.ndarray, number: int) -> np.ndarray:
        """Approximate squared distance of each searching vector to each coded one."""
        rest = searching - self.lists[number // 2]
        out = np.zeros((len(searching), len(codes)))
        for i, (part, values) in enumerate(zip(self.parts, self.codes)):
            table = np.sum((rest[:, None, part] - values[None]) ** 2, axis=2)
            out += table[:, codes[:, i]]
        return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _list_keys(searched: pa.ChunkedArray, lists: int) -> np.ndarray:
    """One number for each row and list that the row's vector searches."""
    searched = searched.combine_chunks()
    row = np.repeat(np.arange(len(searched)), searched.value_lengths().to_numpy())
    return row * lists + searched.flatten().to_numpy()


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Just enough of the links to connect what they connect."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    needed = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            needed.append(i)
    return a[needed], b[needed]


def _connecting(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect all rows and columns that the matrix ``near`` connects."""
    first, linked = near.argmax(axis=0), near.any(axis=0)
    row, column = np.nonzero(near)
    shared = np.zeros((len(rows), len(rows)), bool)
    shared[row, first[column]] = True
    a, b = np.nonzero(shared)
    return _spanning(np.concatenate([rows[first[linked]], rows[a]]), np.concatenate([columns[linked], rows[b]]))


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       cosine: float = COSINE, probes: int = PROBES) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``,
    ``component_id`` is the smallest integer ``key`` reachable by links, and ``kept``
    marks the row that has it. Vectors that are null, empty or zero, or hold a
    null or non-finite component, link with nothing, and neither do vectors of
    different lengths. Rows with equal keys count as vectors of their own but
    share a group. All rows with a null key are left alone.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound & F.col("id").isNotNull(), F.col("v"))).checkpoint()
    distinct = (rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("top", F.array_max(F.transform("v", F.abs)))
                .withColumn("u", F.transform("v", lambda x: x / F.col("top")))
                .withColumn("norm", F.sqrt(F.aggregate("u", F.lit(0.0), lambda s, x: s + x * x)))
                .select("id", "copies", "v", F.size("v").alias("width"),
                        F.transform("u", lambda x: x / F.col("norm")).alias("u"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    found = None
    for width, count in distinct.groupBy("width").count().collect():
        same = distinct.where(F.col("width") == width)
        sample = same.orderBy(F.xxhash64("u")).select("u").limit(SAMPLE).toArrow()
        part = _links(same, VectorIndex(_matrix(sample["u"]), count, cosine), cosine, probes)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = found.checkpoint()
    counts = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = distinct.select("node", "id", "copies", "v").join(counts, "node", "left").join(groups, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(smallest, "component").select(
        F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(named, F.col("v") == F.col("_v"), "left")
    group = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))


def _links(vectors: DataFrame, index: VectorIndex, cosine: float, probes: int) -> DataFrame:
    """Rows with ``node`` and ``links`` (vectors linked to it), or ``node`` and ``other``."""

    def assign(batches):
        for batch in batches:
            home, searched = index.place(_matrix(pa.chunked_array([batch.column("u")])), probes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(searched, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "home", "searched"])

    placed = (vectors.select("node", "copies", "u")
              .mapInArrow(assign, "node long, copies long, u array<double>, home int, searched array<int>").checkpoint())
    blocks = placed.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    listed = (placed.withColumn("list", F.col("home")).join(F.broadcast(blocks), "list")
              .select("list", F.pmod(F.hash("node"), F.col("blocks")).alias("block"), "node", "copies", "u", "searched"))
    # Every searching vector meets every block of its lists; searchers come in blocks of their own.
    searching = (placed.select("node", "copies", "home", "u", F.explode("searched").alias("list")).join(F.broadcast(blocks), "list")
                 .withColumn("turn", F.pmod(F.hash("node", F.lit(1)), F.col("blocks") * 2))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    turns = blocks.select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") * 2 - 1)).alias("turn"))
    listed = listed.join(F.broadcast(turns), "list")

    lists = 2 * len(index.lists)

    def search(group: tuple, searchers: pa.Table, listed: pa.Table) -> pa.Table:
        number = group[0].as_py()
        theirs, ours = _matrix(searchers["u"]), _matrix(listed["u"])
        who, what = searchers["node"].to_numpy(), listed["node"].to_numpy()
        copies, their_copies = listed["copies"].to_numpy(), searchers["copies"].to_numpy()
        home, answering = searchers["home"].to_numpy().astype(np.int64), _list_keys(listed["searched"], lists)
        total, back, links = np.zeros(len(who), np.int64), np.zeros(len(what), np.int64), []
        if len(who) and len(ours):
            codes = index.encode(ours, number)
            limit = (index.reach + index.errors(ours, codes, number)) ** 2
        for a in range(0, len(who) if len(ours) else 0, 256):
            maybe = index.distances(theirs[a:a + 256], codes, number) <= limit
            some = np.flatnonzero(maybe.any(axis=0))
            near = maybe[:, some] & (theirs[a:a + 256] @ ours[some].T >= cosine) & (who[a:a + 256, None] != what[some])
            total[a:a + 256] = near @ copies[some]
            if near.any():
                one, other = np.nonzero(near)
                unseen = ~np.isin(some[other] * lists + home[a + one], answering)
                np.add.at(back, some[other[unseen]], their_copies[a + one[unseen]])
                links.append(_connecting(near, who[a:a + 256], what[some]))
        a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.int64)]) for i in (0, 1))
        a, b = _spanning(a, b)
        counted, nodes = np.concatenate([total, back]), np.concatenate([who, what])
        some = counted > 0
        return pa.table({"node": np.concatenate([nodes[some], a]),
                         "other": pa.array([None] * int(some.sum()) + b.tolist(), pa.int64()),
                         "links": np.concatenate([counted[some], np.zeros(len(a), np.int64)])})

    keys = ["list", "block", "turn"]
    members = listed.select(*keys, "node", "copies", "u", "searched").toDF(*keys, "node", "copies", "u", "searched")
    return (searching.select(*keys, "node", "copies", "home", "u").groupBy(*keys).cogroup(members.groupBy(*keys))
            .applyInArrow(search, "node long, other long, links long"))
