"""Quality rules whose cutoffs carry a guarantee against false rejections.

A rule rejects a text if one sign (say, symbols per word) exceeds a cutoff. The
rules are learned per stratum, such as a language, from labelled documents:
together they may reject at most a share ``risk`` of the good ones. Sets of
rules are tested in a fixed order, each with one more or stricter rule than the
last. An exact binomial test on the good labelled documents decides whether a
set is safe, and testing stops at the first that fails. So only the number of
strata needs correcting for: each has ``error`` divided by it. With probability
1 - ``error`` the rules then reject at most ``risk`` of the good documents in
every stratum.

Of its safe sets a stratum takes the one that rejects most bad documents beyond
the good ones it costs. Without enough labels no set is safe, and without
bad documents none is useful: then nothing is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.llm.measures import SIGNS, ratio, with_measures
from adlift.session import shared_dir

RISK, ERROR = 0.05, 0.05
#: Cutoffs to test for each sign, from lenient to strict.
CUTOFFS = {
    "symbols": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "marks": (2.0, 1.0, 0.5, 0.3),
    "repeated_words": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "repeated_lines": (0.9, 0.7, 0.5, 0.4, 0.3),
    "upper_case": (0.9, 0.7, 0.5, 0.3),
    "word_length": (15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
}
FEWEST_WORDS, MOST_REPEATED = 50, 50
BROADCAST_ROWS = 100_000


def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """Probability of at most ``successes`` in ``trials``, exactly summed."""
    if successes >= trials:
        return 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(chance) + (trials - k) * math.log1p(-chance) for k in range(successes + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def most_false_rejections(trials: int, chance: float, level: float) -> int:
    """Largest count that still shows a rate below ``chance`` at ``level``; -1 if none does."""
    low, high = -1, trials
    while high - low > 1:
        middle = (low + high) // 2
        if binomial_tail(middle, trials, chance) <= level:
            low = middle
        else:
            high = middle
    return low


def learn_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Safe and useful cutoffs: columns ``stratum``, ``sign`` and ``cutoff``.

    ``labelled`` has the signs, ``stratum`` and ``good`` (boolean). Its rows are
    reduced to counts per stratum and rule set before anything else happens.
    """
    # Set n has the rules up to place n: the most lenient of every sign come first.
    rules = [(sign, cutoffs[step]) for step in range(max(map(len, CUTOFFS.values())))
             for sign, cutoffs in CUTOFFS.items() if step < len(cutoffs)]
    first = F.least(*(F.when(F.col(sign) > cutoff, place) for place, (sign, cutoff) in enumerate(rules)))
    strata = labelled.select("stratum").distinct().count()
    limit = F.udf(lambda good: most_false_rejections(good, risk, error / max(1, strata)), "long")
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy(F.asc_nulls_last("place"))
    counts = (labelled.groupBy("stratum", first.alias("place"))
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
              .select("stratum", "place", F.sum("good").over(whole).alias("good"),
                      F.sum("good").over(so_far).alias("lost"), F.sum("bad").over(so_far).alias("caught")))
    best = whole.orderBy(F.desc(F.col("caught") - F.col("lost")), "place")
    chosen = (counts.where("place is not null and caught > lost").where(F.col("lost") <= limit("good"))
              .withColumn("rank", F.row_number().over(best)).where("rank = 1"))
    listed = F.array(*(F.struct(F.lit(place).alias("place"), F.lit(sign).alias("sign"), F.lit(cutoff).alias("cutoff"))
                       for place, (sign, cutoff) in enumerate(rules)))
    return (chosen.select("stratum", "place", F.explode(listed).alias("rule")).where("rule.place <= place")
            .groupBy("stratum", "rule.sign").agg(F.min("rule.cutoff").alias("cutoff")))


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _signs(measured: DataFrame, stratum: str) -> DataFrame:
    return measured.select("*", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
                           *(ratio(*parts).alias(f"_{name}") for name, parts in SIGNS.items()))


def _verdicts(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows."""
    columns = [c for c in measured.columns if c not in ("base_failed", "kept")]
    wide = cutoffs.groupBy(F.col("stratum").alias("_of")).agg(
        *(F.min(F.when(F.col("sign") == name, F.col("cutoff"))).alias(f"_most_{name}") for name in SIGNS))
    # One row per stratum: small enough to send to the texts unless a stratum is nearly a document.
    wide = F.broadcast(wide) if cutoffs.count() <= BROADCAST_ROWS else wide
    joined = _signs(measured.select(columns), stratum).join(wide, F.col("_stratum") == F.col("_of"), "left")
    breaks = F.lit(False)
    for name in SIGNS:
        breaks = breaks | F.coalesce(F.col(f"_{name}") > F.col(f"_most_{name}"), F.lit(False))
    return joined.select(*columns, base_failed().alias("base_failed"), (~base_failed() & ~breaks).alias("kept"))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
                  label: str = "quality", whole_rows: bool = False) -> DataFrame:
    """Measures and verdict of every document.

    Adds the measures, ``base_failed`` (fewer than 50 words, or more than half
    of them in repeated windows) and ``kept`` (passes that and all cutoffs of
    its stratum). Returns ``key`` and these, or with ``whole_rows`` all columns.
    ``labels`` has ``key`` and ``label``, 1 for good and 0 for bad; other values
    and documents that fail the base rule are not used. A null stratum is one of
    its own. Null and blank texts fail; repeated rows are judged alike.
    """
    shared_dir(docs.sparkSession)
    slim = with_measures(docs.select(key, stratum, text), text).drop(text).checkpoint()
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), (F.col(label) == 1).alias("good"))
    known = _signs(slim.where(~base_failed()), stratum).join(marked, F.col(key) == F.col("_key"))
    cutoffs = learn_cutoffs(known.select(F.col("_stratum").alias("stratum"), "good",
                                         *(F.col(f"_{name}").alias(name) for name in SIGNS))).checkpoint()
    return _verdicts(with_measures(docs, text) if whole_rows else slim, cutoffs, stratum)
