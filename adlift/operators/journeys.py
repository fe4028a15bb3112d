"""What ads did to customers over time: recent touches and first purchases of a brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.dates import date_from_key


def journey_attribution(fact: DataFrame, dim_campaign: DataFrame, window_days: int = 30,
                        half_life_days: float = 7.0) -> DataFrame:
    """Share every purchase among the campaigns that recently reached its buyer.

    A campaign reaches a customer on each day of an exposed purchase credited to
    it. A purchase, exposed or organic, is shared among the campaigns whose latest
    such day lies at most ``window_days`` back; a share halves with every
    ``half_life_days``. Purchases that no campaign precedes go to 'unattributed',
    so purchases and revenue add up to the fact's. A purchase without a known
    customer can only follow its own ad.

    Purchases are first summed per customer and day. A touch holds until the same
    campaign's next one or the window's end, and is matched by customer and
    stretch of days, so a very active customer never meets all touches at once.
    """
    day = F.unix_date(date_from_key("date_sk"))
    own = F.when(F.col("ad_exposed"), F.col("campaign_sk"))
    sums = (fact.select("customer_sk", day.alias("day"), own.alias("touch"), "total_amount")
            .groupBy("customer_sk", "day", "touch").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")))
    sums = sums.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("double"))
    alone = sums.where("customer_sk is null").select(F.col("touch").alias("campaign_sk"), "n", "revenue")

    known = sums.where("customer_sk is not null")
    bought = known.groupBy("customer_sk", "day").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    stretch = window_days + 1
    following = F.lead("day").over(Window.partitionBy("customer_sk", "touch").orderBy("day"))
    held = (known.where("touch is not null").select("customer_sk", "touch", F.col("day").alias("since"),
                                                    F.least(F.col("day") + window_days, following - 1).alias("until"))
            .withColumn("stretch", F.explode(F.sequence(F.floor(F.col("since") / stretch), F.floor(F.col("until") / stretch)))))
    weight = F.pow(F.lit(0.5), (F.col("day") - F.col("since")) / F.lit(float(half_life_days)))
    buys = bought.withColumn("stretch", F.floor(F.col("day") / stretch)).alias("b")
    matched = buys.join(held.alias("t"), (F.col("b.customer_sk") == F.col("t.customer_sk")) & (F.col("b.stretch") == F.col("t.stretch"))
                        & F.col("day").between(F.col("since"), F.col("until")), "left")
    shares = matched.select(F.col("b.customer_sk").alias("customer_sk"), "day", "n", "revenue", F.col("touch").alias("campaign_sk"),
                            F.coalesce(weight, F.lit(1.0)).alias("weight"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("customer_sk", "day"))
    shared = shares.select("campaign_sk", (F.col("n") * share).alias("n"), (F.col("revenue") * share).alias("revenue"))

    credit = shared.unionByName(alone).groupBy("campaign_sk").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    rows = dim_campaign.select("campaign_sk", "campaign_id", F.col("budget_usd").cast("double").alias("budget")).unionByName(
        dim_campaign.sparkSession.range(1).select(F.lit(None).cast("long").alias("campaign_sk"), F.lit("unattributed").alias("campaign_id"),
                                                  F.lit(None).cast("double").alias("budget")))
    credit = credit.withColumnRenamed("campaign_sk", "_sk")
    revenue = F.coalesce("revenue", F.lit(0.0))
    return rows.join(credit, F.col("campaign_sk").eqNullSafe(F.col("_sk")), "left").select(
        "campaign_id", F.coalesce("n", F.lit(0.0)).alias("credited_purchases"), revenue.alias("credited_revenue"),
        (revenue / F.nullif("budget", F.lit(0.0))).alias("roas"))


def new_to_brand_report(fact: DataFrame, dim_product: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Customers each campaign won for brands that they had not bought before.

    A purchase is new if its customer has none of that brand on an earlier day;
    those without a known customer, product or brand can't be classified.
    ``organic_new_share`` is the share of new ones among the unexposed purchases
    made while the campaign ran. Ratios are NULL where the divisor is 0.

    Purchases are summed per customer, brand, day and campaign before their first
    day is looked for, so a group has no more rows than that.
    """
    brands = dim_product.select("product_sk", "brand")
    lines = (fact.join(brands, "product_sk", "left").groupBy("customer_sk", "brand", "date_sk", "ad_exposed", "campaign_sk")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")))
    classifiable = F.col("customer_sk").isNotNull() & F.col("brand").isNotNull()
    first = F.min("date_sk").over(Window.partitionBy("customer_sk", "brand"))
    judged = (lines.where(classifiable).withColumn("new", F.col("date_sk") == first).withColumn("known", F.lit(True)).unionByName(
        lines.where(~classifiable).withColumn("new", F.lit(False)).withColumn("known", F.lit(False))))

    won = F.when(F.col("new"), F.col("n"))
    per_campaign = (judged.where("ad_exposed and campaign_sk is not null").groupBy("campaign_sk", "customer_sk")
                    .agg(F.sum("n").alias("n"), F.sum(F.when(~F.col("known"), F.col("n"))).alias("unknown"),
                         F.sum(won).alias("new"), F.sum(F.when(F.col("new"), F.col("revenue"))).alias("revenue"))
                    .groupBy("campaign_sk").agg(*(F.sum(c).alias(c) for c in ("n", "unknown", "new", "revenue")),
                                                F.count("new").alias("customers")))
    organic = (judged.where("known and not ad_exposed").groupBy("date_sk").agg(F.sum("n").alias("n"), F.sum(won).alias("new"))
               .select(date_from_key("date_sk").alias("day"), "n", "new"))
    campaigns = dim_campaign.select("campaign_sk", "campaign_id", "start_date", "end_date", "budget_usd")
    # One row per calendar day on one side, so this small join needs no key.
    usual = (campaigns.join(F.broadcast(organic), F.col("day").between(F.col("start_date"), F.col("end_date")))
             .groupBy("campaign_sk").agg((F.coalesce(F.sum("new"), F.lit(0)) / F.sum("n")).alias("organic_new_share")))
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "unknown", "new", "customers")}
    return campaigns.join(per_campaign, "campaign_sk", "left").join(usual, "campaign_sk", "left").select(
        "campaign_id", count["n"].alias("exposed_purchases"), count["unknown"].alias("unclassified_purchases"),
        count["new"].alias("new_purchases"), count["customers"].alias("new_customers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("new_revenue"),
        (count["new"] / F.nullif(count["n"] - count["unknown"], F.lit(0))).alias("new_share"), "organic_new_share",
        (F.col("budget_usd").cast("double") / F.nullif(count["customers"], F.lit(0))).alias("cost_per_new_customer"))
