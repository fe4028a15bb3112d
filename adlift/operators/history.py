"""Campaign figures as they were known on a date.

Every version of a purchase is current from its arrival until the next one
arrives. Versions are reduced to sums per campaign and period first; a period
then counts for each report date that lies in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _passed(dates: list[dt.date], moment: Column, of: callable) -> Column:
    """How many of the dates are not after ``moment``."""
    return sum((F.when(moment >= of(date), 1).otherwise(0) for date in dates), F.lit(0))


def purchase_periods(purchases: DataFrame, dates: list[dt.date], start: str) -> DataFrame:
    """Exposed purchases and revenue per campaign and range of report dates.

    ``dates`` must ascend. Versions counted here are current on the dates
    number ``first`` to ``until`` - 1; ``settled`` tells whether they still are,
    in which case they count from date ``dated`` on, whenever they arrived.
    """
    version = F.struct("ingested_at", "campaign_id", F.coalesce("ad_exposed", F.lit(False)).alias("exposed"),
                       F.to_date("transaction_date").alias("day"), F.col("total_amount").alias("amount"))
    # Copies of a version collapse before the shuffle; what is left per purchase are its few corrections.
    versions = purchases.groupBy("transaction_id").agg(F.sort_array(F.collect_set(version)).alias("all"))
    following = F.transform("all", lambda v, i: F.struct(v.alias("v"), F.get("all", i + 1)["ingested_at"].alias("next")))
    rows = versions.select(F.inline(following)).where(
        F.col("v.exposed") & F.col("v.campaign_id").isNotNull() & (F.col("v.day") >= F.lit(start).cast("date")))

    def midnight(date: dt.date) -> Column:
        return F.lit(int(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)

    dated = _passed(dates, F.col("v.day"), F.lit)
    arrived = F.greatest(_passed(dates, F.unix_micros("v.ingested_at"), midnight), dated)
    until = F.when(F.col("next").isNull(), len(dates)).otherwise(_passed(dates, F.unix_micros("next"), midnight))
    return rows.groupBy(F.col("v.campaign_id").alias("campaign_id"), arrived.alias("first"), until.alias("until"),
                        dated.alias("dated"), F.col("next").isNull().alias("settled")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("v.amount").alias("revenue"))


def campaign_figures(purchases: DataFrame, campaigns: DataFrame, dates: list[dt.date], start: str = "2024-01-01") -> DataFrame:
    """Exposed purchases and revenue per report date and campaign, as known then and as known now.

    A report date knows rows that arrived before it (00:00 UTC), and counts
    purchases from ``start`` to the day before it. Every campaign has a row for
    every date.
    """
    dates = sorted(set(dates))
    periods = purchase_periods(purchases, dates, start)
    kinds = {"reported": (F.col("first"), F.col("until"), F.lit(True)), "settled": (F.col("dated"), F.lit(len(dates)), F.col("settled"))}

    def counts_for(kind: str) -> Column:
        first, until, counted = kinds[kind]
        each = F.transform(F.sequence(first, until - 1), lambda i: F.struct(i.alias("date"), F.lit(kind).alias("kind")))
        return F.when(counted & (first < until), each).otherwise(F.array().cast("array<struct<date:int,kind:string>>"))

    counted = periods.select("campaign_id", "purchases", "revenue", F.explode(F.flatten(F.array(*map(counts_for, kinds)))).alias("at"))
    sums = counted.groupBy("campaign_id", F.array(*map(F.lit, dates))[F.col("at.date")].alias("report_date")).agg(*[
        x.alias(f"{kind}_{name}") for kind in kinds
        for name, x in (("purchases", F.sum(F.when(F.col("at.kind") == kind, F.col("purchases")))),
                        ("revenue", F.sum(F.when(F.col("at.kind") == kind, F.col("revenue")))))])
    every = campaigns.select("campaign_id", F.explode(F.array(*map(F.lit, dates))).alias("report_date"))
    zero = F.lit(0)
    return every.join(sums, ["campaign_id", "report_date"], "left").select(
        "report_date", "campaign_id", *[F.coalesce(f"{kind}_{name}", zero).cast(t).alias(f"{kind}_{name}")
                                        for kind in kinds for name, t in (("purchases", "long"), ("revenue", "decimal(22,2)"))])
