"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should hold it. Among
all rates up to ``MOST_COPIES`` that give every source its target number of
words, the mix takes those closest to one copy of each document in relative
entropy. Their form is ``min(MOST_COPIES, exp(tilt * size))`` with one tilt per
source, the variable of a convex dual problem. Newton steps find all tilts at
once; each step is an aggregation over the distinct document sizes of each
source, so a step never reads the documents again.

Rates become whole copies in two steps that keep the totals: running sums of
the rates, from the largest size down, are rounded; the few words by which a
source then misses its target are made up with its shortest documents. Within
one size, a hash of the key decides who gets the extra copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.ranking import dense_sequence

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
WEIGHTS = (5, 2, 1)
SHARE = 1.5
_STEPS_PER_ROUND, _MOST_ROUNDS, _TOLERANCE = 4, 25, 1e-7


def weighted_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                     most: float = MOST_COPIES) -> DataFrame:
    """Add ``number`` and ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times all words among them. No target exceeds ``most`` times the
    source; what is over goes to the others by weight. In order of the size per
    weight, the full sources come first, which gives the final level directly.
    """
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = numbered.withColumn("weight", turn[(F.col("number") - 1) % len(weights)])
    room = most * F.col("source_size")
    everyone = Window.partitionBy()
    before = Window.orderBy(room / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everyone)
    left = total - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / open_weight).withColumn("full", room <= F.col("weight") * F.col("level"))
    # The level of the first source that is not full; later ones, computed as if it were full, are lower.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return levelled.select("source", "source_size", "number",
                           F.when(F.col("full"), room).otherwise(F.col("weight") * level).alias("target"))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * size, F.lit(50.0))))


def _newton_step(tilts: DataFrame, sizes: DataFrame, most: float) -> DataFrame:
    """Move each source's tilt towards its target, within the bounds known so far."""
    words = F.col("n") * F.col("size") * _rate(F.col("tilt"), F.col("x"), most)
    reached = (sizes.join(tilts, "number").groupBy("number", "target", "low", "high", "tilt")
               .agg(F.sum(words).alias("words"),
                    F.sum(F.when(F.col("tilt") * F.col("x") < F.log(F.lit(float(most))), words * F.col("x"))
                          .otherwise(0.0)).alias("slope")))
    over = F.col("words") > F.col("target")
    bounded = reached.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn(
        "high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
    step = F.col("tilt") + (F.col("target") - F.col("words")) / F.nullif("slope", F.lit(0.0))
    middle = (F.when(F.col("high").isNull(), 2 * F.col("low") + 1).when(F.col("low").isNull(), 2 * F.col("high") - 1)
              .otherwise((F.col("low") + F.col("high")) / 2))
    fits = ((step > F.col("low")) | F.col("low").isNull()) & ((step < F.col("high")) | F.col("high").isNull())
    done = F.abs(F.col("words") - F.col("target")) <= _TOLERANCE * F.col("target")
    return bounded.select("number", "target", "low", "high",
                          F.when(done, F.col("tilt")).when(fits, step).otherwise(middle).alias("tilt"),
                          done.alias("done"))


def source_tilts(sizes: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """The tilt of each source ``number`` that has room between nothing and full.

    ``sizes`` has ``number``, ``size``, ``n`` documents of it, and ``x``, the
    size relative to the source's mean.
    """
    unknown = F.lit(None).cast("double")
    tilts = (targets.where((F.col("target") > 0) & (F.col("target") < most * F.col("source_size")))
             .select("number", "target", unknown.alias("low"), unknown.alias("high"), F.lit(0.0).alias("tilt")))
    for _ in range(_MOST_ROUNDS):
        for _ in range(_STEPS_PER_ROUND):
            tilts = _newton_step(tilts.drop("done"), sizes, most)
        tilts = tilts.checkpoint()
        if tilts.where("not done").isEmpty():
            break
    return tilts.select("number", "tilt")


def _copies_by_size(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Copies that all documents of one source and size get together."""
    n, size = F.col("n"), F.col("size")
    tilted = (sizes.join(source_tilts(sizes, targets, most), "number", "left")
              .join(targets.select("number", "target", "source_size"), "number")
              .withColumn("rate", F.when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("x"), most))
                          .when(F.col("target") > 0, float(most)).otherwise(0.0)))
    down = Window.partitionBy("number").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("number").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    whole = tilted.withColumn("sum", F.sum(n * F.col("rate")).over(down))
    copies = F.floor(F.col("sum") + 0.5) - F.floor(F.col("sum") - n * F.col("rate") + 0.5)
    whole = whole.withColumn("copies", F.greatest(F.lit(0), F.least(copies, most * n)))
    whole = whole.withColumn("missing", F.col("target") - F.sum(F.col("copies") * size).over(Window.partitionBy("number")))
    room = F.when(F.col("missing") > 0, most * n - F.col("copies")).otherwise(F.col("copies"))
    whole = whole.withColumn("room", room).withColumn("filled", F.sum(F.col("room") * size).over(up))
    short = F.floor((F.abs("missing") - F.col("filled") + F.col("room") * size) / F.nullif("size", F.lit(0)))
    change = F.greatest(F.lit(0), F.least(F.col("room"), F.coalesce(short, F.lit(0))))
    return whole.select("number", "size", "n", "start", "source_size", "target",
                        (F.col("copies") + F.signum("missing").cast("long") * change).alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``size`` (words), ``source_size`` and ``target`` (words of
    its source, and words the mix wants from it), ``copies`` (0 to ``most``)
    and ``taken`` (``copies`` times ``size``). A null source is a source of its
    own. Documents without words have size 0 and add nothing to a total.
    Repeated rows count, and are taken, each for itself. Reruns agree.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    placed = dense_sequence(sized, [F.asc_nulls_last("source"), F.asc("size"), F.xxhash64("key"), F.col("key")], "place")
    by_size = placed.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start")).checkpoint()
    per_source = by_size.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                               F.sum("n").alias("documents"))
    targets = weighted_targets(per_source.drop("documents"), weights, share, most).checkpoint()
    numbers = targets.select("number", F.col("source").alias("name"), F.col("source_size").alias("all"))
    mean = F.greatest(F.col("all"), F.lit(1)) / F.sum("n").over(Window.partitionBy("number"))
    sizes = (by_size.join(numbers, by_size["source"].eqNullSafe(numbers["name"]))
             .select("number", "source", "size", "n", "start", (F.col("size") / mean).alias("x")).checkpoint())
    plan = _copies_by_size(sizes.drop("source"), targets, most).join(
        targets.select("number", F.col("source").alias("name")), "number").withColumnRenamed("size", "of_size")
    every = F.floor(F.col("copies") / F.col("n"))
    extra = (F.col("place") - F.col("start") < F.col("copies") - every * F.col("n")).cast("long")
    return (placed.join(plan, placed["source"].eqNullSafe(plan["name"]) & (F.col("size") == F.col("of_size")))
            .select(F.col("key").alias(key), "size", "source_size", F.col("target").cast("double").alias("target"),
                    (every + extra).alias("copies"), ((every + extra) * F.col("size")).alias("taken")))
