"""Exposure lift against comparable sales: same day and category, or the period before.

Both functions take sales with ``day``, ``category`` (standard spelling),
``ad_exposed`` and ``total_amount``, and leave out rows that lack an amount or
a category. They first reduce sales to one row per day and category, so what
follows doesn't grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift import schemas
from adlift.operators.standards import standard_spelling


def _usable(sales: DataFrame) -> DataFrame:
    return sales.where("total_amount is not null and category is not null")


def matched_exposure_lift(sales: DataFrame) -> DataFrame:
    """Order value of exposed purchases against organic ones of the same day and category.

    A day and category is matched if it has at least two purchases in each arm.
    Organic means are weighted by the exposed purchases beside them, and
    ``std_error`` belongs to the difference of the two averages. One row; the
    averages are NULL if nothing matches.
    """
    amount, measures = F.col("total_amount").cast("double"), []
    for arm, which in (("e", F.col("ad_exposed")), ("o", ~F.col("ad_exposed"))):
        own = F.when(which, amount)
        measures += [F.count(own).alias(f"n{arm}"), F.avg(own).alias(f"m{arm}"), F.var_samp(own).alias(f"v{arm}")]
    groups = _usable(sales).groupBy("day", "category").agg(*measures).withColumn("matched", (F.col("ne") >= 2) & (F.col("no") >= 2))

    def total(value):
        return F.sum(F.when(F.col("matched"), value))

    ne, no = F.col("ne"), F.col("no")
    sums = groups.agg(F.coalesce(total(ne), F.lit(0)).alias("matched_exposed"),
                      F.coalesce(F.sum(F.when(~F.col("matched"), ne)), F.lit(0)).alias("unmatched_exposed"),
                      total(ne * F.col("me")).alias("e"), total(ne * F.col("mo")).alias("o"),
                      total(ne * ne * (F.col("ve") / F.nullif(ne, F.lit(0)) + F.col("vo") / F.nullif(no, F.lit(0)))).alias("v"))
    rows = F.nullif("matched_exposed", F.lit(0))
    means = sums.select("matched_exposed", "unmatched_exposed", (F.col("e") / rows).alias("exposed_aov"),
                        (F.col("o") / rows).alias("organic_aov"), (F.sqrt("v") / rows).alias("std_error"))
    lift = (F.col("exposed_aov") - F.col("organic_aov")) / F.nullif("organic_aov", F.lit(0.0)) * 100
    return means.select("matched_exposed", "unmatched_exposed", "exposed_aov", "organic_aov", lift.alias("lift_pct"), "std_error")


def campaign_sales_lift(sales: DataFrame, campaigns: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Change of sales in each campaign's category from the equally long period before it.

    ``lift_pct`` sets it against the change in all other categories. It is NULL
    if one of the four sums is 0, or if a period is partly outside ``start`` to
    ``end``, where sales aren't known. Overlapping campaigns are not separated.
    Each campaign meets the days of its two periods, never single sales.
    """
    daily = _usable(sales).groupBy("day", "category").agg(F.sum("total_amount").alias("sales"))
    target = standard_spelling("target_category", schemas.CATEGORIES)
    periods = campaigns.select("campaign_id", "start_date", "end_date", target.alias("target"),
                               F.date_sub("start_date", F.datediff("end_date", "start_date") + 1).alias("base_date"))
    days = periods.where("start_date <= end_date").withColumn("day", F.explode(F.sequence("base_date", "end_date")))
    names = []
    for kind, same in (("target", F.col("category") == F.col("target")), ("other", F.col("category") != F.col("target"))):
        names += [(f"{kind}_sales", same & (F.col("day") >= F.col("start_date"))), (f"{kind}_base_sales", same & (F.col("day") < F.col("start_date")))]
    sums = days.join(daily, "day").groupBy("campaign_id").agg(*[F.sum(F.when(which, F.col("sales"))).alias(n) for n, which in names])
    filled = periods.join(sums, "campaign_id", "left").select(
        "campaign_id", "base_date", "end_date", *[F.coalesce(n, F.lit(0)).cast("decimal(22,2)").alias(n) for n, _ in names])
    t, tb, o, ob = (F.nullif(F.col(n).cast("double"), F.lit(0.0)) for n, _ in names)
    known = (F.col("base_date") >= F.lit(start).cast("date")) & (F.col("end_date") <= F.lit(end).cast("date"))
    return filled.select("campaign_id", *[n for n, _ in names], F.when(known, (t / tb / (o / ob) - 1) * 100).alias("lift_pct"))
