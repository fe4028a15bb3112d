"""Connected components of a link table, by rewiring links into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.session import shared_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node ``a`` and its neighbours ``b`` to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a").select("a", "b", "m")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node ``a`` has one link only, to a node that has none of its own."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``, in any direction and with repeats;
    links to itself are ignored. Alternating large-star and small-star steps
    turn each component into a star around its smallest node; the number of
    steps grows with the logarithm of the component size, and a hub with many
    links is only ever aggregated, never collected.
    """
    shared_dir(links.sparkSession)
    ordered = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    while not _all_stars(ordered):
        both = ordered.union(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        ordered = (small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m"))
                   .distinct().checkpoint())
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        ordered.select("b", "b").distinct().toDF("node", "component"))
