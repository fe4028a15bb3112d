"""Campaign attribution: last-touch and linear credit, the combined report,
top campaigns and campaign reach.

Both models take exposed purchases only and report per campaign with its
five attributes; a row with a NULL attribute leaves the report. Fact rows are
aggregated by campaign key before the (small) campaign dimension is joined,
so the join never sees fact-sized input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift import schemas
from adlift.functions.dates import date_from_key
from adlift.functions.formatting import fixed2_label, money_label, short_name
from adlift.functions.rounding import round_even
from adlift.session import shared_dir

REPORT_COLUMNS = [
    "campaign_id", "campaign_name", "channel", "target_category", "budget_usd",
    "attributed_transactions", "attributed_revenue", "avg_order_value", "roas", "attribution_model",
]
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")


def _complete_campaigns(dim_campaign: DataFrame) -> DataFrame:
    attrs = dim_campaign.select("campaign_sk", *schemas.CAMPAIGN_ATTRIBUTES)
    complete = None
    for name in schemas.CAMPAIGN_ATTRIBUTES:
        cond = F.col(name).isNotNull()
        complete = cond if complete is None else complete & cond
    return attrs.filter(complete)


def exposed_pairs(purchases: DataFrame, customer: str = "customer_sk", campaign: str = "campaign_sk") -> DataFrame:
    """Exposed purchases per buyer and campaign: their number and order value.

    NULL keys form pairs of their own. Both attribution models and the reach
    of campaigns follow from these pairs, and a hot buyer is reduced to a few
    of them before any shuffle.
    """
    return purchases.filter(F.col("ad_exposed")).groupBy(customer, campaign).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("revenue"))


def campaigns_per_customer(pairs: DataFrame) -> DataFrame:
    """Distinct campaigns that reached each exposed customer, over the whole period.

    Takes :func:`exposed_pairs`. Purchases before and after each campaign
    count alike. A customer whose exposed purchases all lack a known campaign
    gets 0.
    """
    return (pairs.filter(F.col("customer_sk").isNotNull())
            .groupBy("customer_sk").agg(F.count("campaign_sk").alias("num_campaigns")))


def campaign_kpis(df: DataFrame, revenue: str = "attributed_revenue",
                  transactions: str = "attributed_transactions") -> DataFrame:
    """Order value (2 places) and return on ad spend (4 places), rounded half-even;
    NULL where the divisor is 0."""
    rev = F.col(revenue).cast("double")
    txn = F.col(transactions).cast("double")
    budget = F.col("budget_usd").cast("double")
    return (df.withColumn("avg_order_value", round_even(F.when(txn != 0, rev / txn), 2))
              .withColumn("roas", round_even(F.when(budget != 0, rev / budget), 4)))


def sort_report(df: DataFrame, keys: list[str], ascending: list[bool]) -> DataFrame:
    """Sort on several keys with mixed directions, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if up else F.col(k).desc_nulls_last()
                        for k, up in zip(keys, ascending)])


def last_touch_attribution(fact: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Full credit to the campaign recorded on each exposed purchase.

    No ordering of touches is involved. ``avg_order_value`` and ``roas`` are
    rounded half-even to 2 and 4 places; ``roas`` is NULL for a zero budget.
    """
    per_campaign = (fact.filter(F.col("ad_exposed") & F.col("campaign_sk").isNotNull())
                    .groupBy("campaign_sk")
                    .agg(F.count(F.lit(1)).alias("attributed_transactions"),
                         F.sum("total_amount").alias("_revenue")))
    return last_touch_report(per_campaign, dim_campaign)


def last_touch_report(per_campaign: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """The last-touch report from each campaign's ``attributed_transactions`` and ``_revenue``."""
    joined = per_campaign.join(_complete_campaigns(dim_campaign), "campaign_sk", "inner")
    credited = joined.select(
        *schemas.CAMPAIGN_ATTRIBUTES, "attributed_transactions",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("double").alias("attributed_revenue"))
    return campaign_kpis(credited).withColumn("attribution_model", F.lit("last_touch")).select(REPORT_COLUMNS)


def linear_attribution(fact: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Split each exposed purchase's credit by the campaigns that reached its buyer.

    With n the buyer's distinct campaigns over the whole period
    (:func:`campaigns_per_customer`), a purchase gives 1/n of a purchase and
    ``total_amount``/n to its own campaign only. The shares of the buyer's
    other campaigns are dropped, so credited revenue falls below exposed
    revenue; this is the model as specified and is not corrected. Sums are
    rounded (1 and 2 places) before order value and ROAS are derived from
    them, so 80.00 / 1.2 gives 66.67.

    Purchases are first reduced to one row per (customer, campaign), which
    also yields n without joining a per-customer table back onto fact rows;
    amounts are summed exactly per (campaign, n) before dividing.
    """
    return linear_from_pairs(exposed_pairs(fact), dim_campaign)


def linear_from_pairs(pairs: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """:func:`linear_attribution` from :func:`exposed_pairs`."""
    with_n = pairs.filter(F.col("customer_sk").isNotNull()).withColumn("_n", F.count("campaign_sk").over(Window.partitionBy("customer_sk")))
    by_n = (with_n.filter(F.col("campaign_sk").isNotNull())
            .groupBy("campaign_sk", "_n")
            .agg(F.sum("purchases").alias("_rows"), F.sum("revenue").alias("_amount")))
    credit = by_n.groupBy("campaign_sk").agg(
        F.sum(F.col("_rows") / F.col("_n")).alias("_txn"),
        F.sum(F.col("_amount").cast("double") / F.col("_n")).alias("_rev"))
    joined = credit.join(_complete_campaigns(dim_campaign), "campaign_sk", "inner")
    credited = joined.select(*schemas.CAMPAIGN_ATTRIBUTES,
                             round_even("_txn", 1).alias("attributed_transactions"),
                             round_even("_rev", 2).alias("attributed_revenue"))
    return campaign_kpis(credited).withColumn("attribution_model", F.lit("linear_mta")).select(REPORT_COLUMNS)


def attribution_results(last_touch: DataFrame, linear: DataFrame) -> DataFrame:
    """Both models in one report, by model ascending then revenue descending."""
    both = (last_touch.withColumn("attributed_transactions", F.col("attributed_transactions").cast("double"))
            .select(REPORT_COLUMNS)
            .unionByName(linear.select(REPORT_COLUMNS)))
    return sort_report(both, ["attribution_model", "attributed_revenue", "campaign_id"], [True, False, True])


def attribution_from_pairs(pairs: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """The report of both models from :func:`exposed_pairs`."""
    per_campaign = (pairs.filter(F.col("campaign_sk").isNotNull()).groupBy("campaign_sk")
                    .agg(F.sum("purchases").alias("attributed_transactions"), F.sum("revenue").alias("_revenue")))
    return attribution_results(last_touch_report(per_campaign, dim_campaign), linear_from_pairs(pairs, dim_campaign))


def top_campaigns(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` campaigns with the most attributed revenue under each model.

    Ties are broken by campaign id. The input has one row per campaign and
    model, so the per-model window runs over a campaign-sized table.
    """
    ranked = Window.partitionBy("attribution_model").orderBy(
        F.col("attributed_revenue").desc_nulls_last(), F.col("campaign_id").asc())
    return (results.withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k)
            .select("attribution_model", "rank", "campaign_id", "campaign_name", "channel",
                    "attributed_revenue", "roas"))


def top_campaign_display(top: DataFrame) -> DataFrame:
    """Printable labels: name cut to 34 characters, '$1,234.56' revenue, 2-place ROAS."""
    return top.select(
        "attribution_model", "rank",
        short_name("campaign_name").alias("name_label"),
        "channel",
        money_label("attributed_revenue").alias("revenue_label"),
        fixed2_label("roas").alias("roas_label"),
    )


def campaign_window_reach(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases inside each campaign's running window, and the exposed share.

    Purchases are first counted per day and exposing campaign, in one pass. All
    that follows joins and sums that small table.
    """
    shared_dir(purchases.sparkSession)
    campaign = F.when(F.col("ad_exposed"), F.col("campaign_id"))
    cells = purchases.groupBy("date_sk", campaign.alias("campaign_id")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    daily = cells.groupBy(date_from_key("date_sk").alias("_day")).agg(F.sum("_rows").alias("_rows"))
    camp = campaigns.select("campaign_id", "start_date", "end_date")
    in_window = (camp.join(F.broadcast(daily), F.col("_day").between(F.col("start_date"), F.col("end_date")))
                 .groupBy("campaign_id").agg(F.sum("_rows").alias("window_purchases")))
    exposed = cells.where("campaign_id is not null").groupBy("campaign_id").agg(F.sum("_rows").alias("exposed_purchases"))
    out = camp.join(in_window, "campaign_id", "left").join(exposed, "campaign_id", "left")
    window = F.coalesce(F.col("window_purchases"), F.lit(0)).cast("long")
    hits = F.coalesce(F.col("exposed_purchases"), F.lit(0)).cast("long")
    active = F.when(F.col("end_date") >= F.col("start_date"),
                    F.datediff("end_date", "start_date") + 1).otherwise(F.lit(0)).cast("int")
    return out.select(
        "campaign_id", active.alias("active_days"), window.alias("window_purchases"),
        hits.alias("exposed_purchases"),
        F.when(window != 0, hits / window).alias("exposure_share"))


def approx_campaign_reach(fact_with_campaign: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct exposed customers per campaign (HyperLogLog++).

    With a relative standard deviation of 1%, the estimate stays well inside
    10% of the exact count; the sketch is mergeable, so it aggregates
    map-side and never holds a campaign's customers in one place.
    """
    rows = fact_with_campaign.filter(F.col("ad_exposed") & F.col("customer_sk").isNotNull()
                                     & F.col("campaign_id").isNotNull())
    return rows.groupBy("campaign_id").agg(
        F.greatest(F.approx_count_distinct("customer_sk", relative_sd), F.lit(1)).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("purchases"))


def campaign_daily_roas(fact: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Last-touch revenue per campaign and day, with running revenue and ROAS.

    One row per campaign and day with exposed purchases credited to it.
    Fact rows are reduced to (campaign, day) first; the running sums are
    windows per campaign over at most one row per calendar day.
    ``cumulative_roas`` is round-even(cumulative revenue / budget, 4), NULL
    for a zero budget.
    """
    daily = (fact.filter(F.col("ad_exposed") & F.col("campaign_sk").isNotNull())
             .groupBy("campaign_sk", "date_sk")
             .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_amount").alias("_revenue")))
    joined = daily.join(dim_campaign.select("campaign_sk", "campaign_id", "budget_usd"), "campaign_sk", "inner")
    upto = Window.partitionBy("campaign_id").orderBy("date_sk").rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.coalesce(F.col("_revenue"), F.lit(0))
    running = F.sum(revenue).over(upto)
    budget = F.col("budget_usd").cast("double")
    return joined.select(
        "campaign_id", date_from_key("date_sk").alias("day"), "purchases",
        revenue.cast("double").alias("revenue"),
        running.cast("double").alias("cumulative_revenue"),
        round_even(F.when(budget != 0, running.cast("double") / budget), 4).alias("cumulative_roas"))


def audience_reach_by_tier(pairs: DataFrame, dim_customer: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Exposed customers per campaign and loyalty tier, against the tier and the campaign.

    Takes :func:`exposed_pairs`, which hold each customer once per campaign.
    Tiers are compared without case and surrounding white space; any other
    value, or none, is 'Unknown'. Every campaign has a row for each tier.
    ``in_audience`` is NULL for audiences that tiers don't define.
    """
    spelled = F.initcap(F.regexp_replace("loyalty_tier", r"^\s+|\s+$", ""))
    tier = F.when(spelled.isin(*LOYALTY_TIERS), spelled).otherwise(F.lit("Unknown"))
    customers = dim_customer.select("customer_sk", tier.alias("loyalty_tier"))
    sizes = customers.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("_size"))
    reached = (pairs.filter(F.col("campaign_sk").isNotNull()).select("customer_sk", "campaign_sk")
               .join(customers, "customer_sk").groupBy("campaign_sk", "loyalty_tier").agg(F.count(F.lit(1)).alias("_reached")))
    every = dim_campaign.select("campaign_sk", "campaign_id", "target_audience", F.explode(
        F.array(*map(F.lit, (*LOYALTY_TIERS, "Unknown")))).alias("loyalty_tier"))
    counted = (every.join(reached, ["campaign_sk", "loyalty_tier"], "left").join(sizes, "loyalty_tier", "left")
               .withColumn("exposed_customers", F.coalesce("_reached", F.lit(0)).cast("long"))
               .withColumn("tier_customers", F.coalesce("_size", F.lit(0)).cast("long"))
               .withColumn("_all", F.sum("exposed_customers").over(Window.partitionBy("campaign_sk"))))
    audience = F.col("target_audience")
    return counted.select(
        "campaign_id", "loyalty_tier", "target_audience",
        F.when(audience == "all", True).when(audience == "loyalty_gold", F.col("loyalty_tier") == "Gold").alias("in_audience"),
        "exposed_customers", "tier_customers",
        (F.col("exposed_customers") / F.nullif("tier_customers", F.lit(0))).alias("reach_rate"),
        (F.col("exposed_customers") / F.nullif("_all", F.lit(0))).alias("reach_share"))


def campaign_profit(fact: DataFrame, dim_campaign: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What each campaign's budget bought: impressions, customers and gross profit.

    A purchase's profit is its order value less the cost of its units, which is
    the list price without the margin. Purchases that lack one of these values
    are counted as unpriced and add no profit. Rows are summed per campaign and
    customer first, which also gives the exact number of customers.
    """
    costs = dim_product.select("product_sk", (F.col("base_price") * (F.lit(1) - F.col("margin_pct"))).alias("_cost"))
    exposed = fact.filter(F.col("ad_exposed") & F.col("campaign_sk").isNotNull()).join(costs, "product_sk", "left")
    profit = F.col("total_amount") - F.col("quantity") * F.col("_cost")
    totals = (exposed.groupBy("campaign_sk", "customer_sk")
              .agg(F.count(F.lit(1)).alias("_rows"), F.count(profit).alias("_priced"), F.sum(profit).alias("_profit"))
              .groupBy("campaign_sk").agg(F.sum("_rows").alias("_rows"), F.sum("_priced").alias("_priced"),
                                          F.sum("_profit").alias("_profit"), F.count("customer_sk").alias("_customers")))
    budget = F.col("budget_usd").cast("double")
    counted = (dim_campaign.join(totals, "campaign_sk", "left")
               .withColumn("impressions", budget / F.nullif(F.col("cpm").cast("double"), F.lit(0.0)) * 1000)
               .withColumn("purchases", F.coalesce("_rows", F.lit(0)).cast("long"))
               .withColumn("reached_customers", F.coalesce("_customers", F.lit(0)).cast("long"))
               .withColumn("gross_profit", F.coalesce("_profit", F.lit(0)).cast("decimal(26,4)")))
    return counted.select(
        "campaign_id", "budget_usd", "impressions", "purchases", "reached_customers",
        (budget / F.nullif("reached_customers", F.lit(0))).alias("cost_per_customer"),
        (F.col("purchases") / F.nullif("impressions", F.lit(0.0)) * 1000).alias("purchases_per_1000"),
        (F.col("purchases") - F.coalesce("_priced", F.lit(0))).alias("unpriced_purchases"), "gross_profit",
        (F.col("gross_profit") - F.col("budget_usd")).cast("decimal(26,4)").alias("net_profit"))
