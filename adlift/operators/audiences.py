"""Who campaigns reach, and what customers are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.functions.ranking import count_below
from adlift.session import shared_dir


def campaign_overlap(pairs: DataFrame) -> DataFrame:
    """Customers that two campaigns both reached, per pair of campaigns with any.

    ``pairs`` names each reached customer and campaign once. Most customers
    share their set of campaigns with many others, so sets are counted first
    and pairs are made once per set; a set has no more members than there are
    campaigns. ``overlap`` is the shared part of all customers that either reached.
    """
    sets = (pairs.groupBy("customer_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("set"))
            .groupBy("set").agg(F.count(F.lit(1)).alias("customers")))
    first = sets.select("set", "customers", F.posexplode("set").alias("at", "campaign_a"))
    # A campaign paired with itself has all its customers.
    counts = (first.select("customers", "campaign_a", F.explode(F.slice("set", F.col("at") + 1, F.size("set"))).alias("campaign_b"))
              .groupBy("campaign_a", "campaign_b").agg(F.sum("customers").alias("shared_customers")))
    reached = counts.where("campaign_a = campaign_b")
    a = reached.select("campaign_a", F.col("shared_customers").alias("customers_a"))
    b = reached.select("campaign_b", F.col("shared_customers").alias("customers_b"))
    either = F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    return (counts.where("campaign_a <> campaign_b").join(a, "campaign_a").join(b, "campaign_b")
            .select("campaign_a", "campaign_b", "customers_a", "customers_b", "shared_customers",
                    (F.col("shared_customers") / either).alias("overlap")))


def value_deciles(values: DataFrame, value: str, deciles: int = 10) -> list:
    """The smallest value of each decile that any row is in: (decile, value), ascending.

    A row's decile is 1 + floor(10 s / n), s being the number of rows with a
    smaller value, so equal values share one.
    """
    ranked = count_below(values, value)
    total = values.count()
    decile = (1 + F.floor(F.lit(deciles) * F.col("below") / F.lit(max(total, 1)).cast("decimal(20,0)"))).cast("int")
    return [tuple(r) for r in ranked.groupBy(decile.alias("decile")).agg(F.min(value)).orderBy("decile").collect()]


def customer_value_profile(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, spend, favourite category and value decile of every customer.

    ``purchases`` has ``customer_id``, ``category`` (NULL if unknown), ``day``,
    ``ad_exposed`` and ``total_amount``. Customers without purchases have zero
    counts and spend. Ties for ``top_category`` go to the first in
    character-code order. Purchases are summed per customer and category before
    anything else, so a customer with a large share of them is a few rows.
    """
    shared_dir(purchases.sparkSession)
    sums = (purchases.where("customer_id is not null").groupBy("customer_id", "category")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("ad_exposed").alias("exposed"), F.min("day").alias("first"),
                 F.max("day").alias("last"), F.sum("total_amount").alias("spend"))
            .groupBy("customer_id")
            .agg(F.sum("n").alias("purchases"), F.sum("exposed").alias("exposed_purchases"), F.min("first").alias("first_purchase"),
                 F.max("last").alias("last_purchase"), F.sum("spend").alias("total_spend"),
                 F.min(F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), "category")))["category"].alias("top_category")))
    zero = F.lit(0)
    profile = customers.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id", F.coalesce("purchases", zero).cast("long").alias("purchases"),
        F.coalesce("exposed_purchases", zero).cast("long").alias("exposed_purchases"), "first_purchase", "last_purchase",
        F.coalesce("total_spend", zero).cast("decimal(22,2)").alias("total_spend"), "top_category").checkpoint()
    decile = F.lit(1)
    for number, least in value_deciles(profile, "total_spend"):
        decile = F.when(F.col("total_spend") >= F.lit(least), number).otherwise(decile)
    return profile.withColumn("value_decile", decile)
