"""Exposed-versus-organic comparisons: summaries, purchase frequency, the
Welch and chi-square tests, lift by ad channel and the two-row test report.

Fact-sized inputs are reduced to sufficient statistics (counts, sums,
variances, frequency histograms) by distributed aggregation; p-values are
computed on the final one-row results only. These comparisons are
descriptive: the frequency test's unit is a (customer, arm) pair, so one
customer can sit in both arms, and nothing here is a causal estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlift.functions.dates import date_from_key
from adlift.functions.formatting import exposure_label, fixed2_label, signed_percent
from adlift.functions.rounding import round_even
from adlift.functions.stats import chi_square_upper_p, relative_lift, student_t_two_sided_p


def high_frequency_flag(freq: DataFrame, median: DataFrame) -> DataFrame:
    """``high_freq = txn_count >= median``; a count equal to the median is high.

    The median is a one-row table, broadcast to every task.
    """
    cut = median.select("median_txn_count")
    return freq.crossJoin(F.broadcast(cut)).withColumn(
        "high_freq", F.col("txn_count") >= F.col("median_txn_count")).drop("median_txn_count")


def exposure_summary(fact: DataFrame) -> DataFrame:
    """Count, average order value and revenue per arm, exposed row first.

    Money is summed exactly and rounded half away from zero to 2 places;
    the average is the exact sum over the non-NULL count, rounded the same.
    """
    return summary_from_sums(fact.groupBy("ad_exposed").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n")))


def summary_from_sums(grouped: DataFrame) -> DataFrame:
    """The exposure summary from each arm's ``txn_count``, exact ``_sum`` and non-NULL count ``_n``."""
    avg = F.when(F.col("_n") > 0, F.round(F.col("_sum") / F.col("_n").cast("decimal(20,0)"), 2))
    return grouped.select(
        "ad_exposed", "txn_count",
        avg.cast("decimal(16,2)").alias("avg_order_value"),
        F.round(F.col("_sum"), 2).cast("decimal(22,2)").alias("total_revenue"),
    ).orderBy(F.col("ad_exposed").desc())


def exposure_overview(fact: DataFrame) -> DataFrame:
    """One row: purchases per arm, their shares, and mean order values."""
    exposed = F.col("ad_exposed")
    amount = F.col("total_amount")
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count_if(exposed).alias("exposed_purchases"),
        F.count_if(~exposed).alias("organic_purchases"),
        F.sum(amount).alias("_s"), F.count(amount).alias("_n"),
        F.sum(F.when(exposed, amount)).alias("_se"), F.count(F.when(exposed, amount)).alias("_ne"),
        F.sum(F.when(~exposed, amount)).alias("_so"), F.count(F.when(~exposed, amount)).alias("_no"))

    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    total = F.col("total_purchases")
    return agg.select(
        "total_purchases", "exposed_purchases", "organic_purchases",
        F.when(total > 0, F.col("exposed_purchases") * 100.0 / total).alias("exposed_pct"),
        F.when(total > 0, F.col("organic_purchases") * 100.0 / total).alias("organic_pct"),
        mean("_s", "_n").alias("avg_order_value"),
        mean("_se", "_ne").alias("exposed_avg_order_value"),
        mean("_so", "_no").alias("organic_avg_order_value"))


def customer_frequency(fact: DataFrame, customer: str = "customer_sk") -> DataFrame:
    """Purchases per (customer, arm); a customer in both arms has two rows."""
    return (fact.filter(F.col(customer).isNotNull())
            .groupBy(customer, "ad_exposed")
            .agg(F.count(F.lit(1)).alias("txn_count")))


def _histogram(freq: DataFrame) -> DataFrame:
    """Distinct purchase counts with their multiplicity and running totals.

    The histogram has one row per distinct count; since those counts sum to
    at most the number of purchases, it has fewer than sqrt(2 x purchases)
    rows, so the running-total window over it is small.
    """
    hist = freq.groupBy("txn_count").agg(F.count(F.lit(1)).alias("_pairs"))
    upto = Window.orderBy("txn_count").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("_upto", F.sum("_pairs").over(upto))


def median_frequency(freq: DataFrame) -> DataFrame:
    """Exact pooled median of ``txn_count``; the mean of the middle two for an even count."""
    hist = _histogram(freq)
    total = hist.agg(F.sum("_pairs").alias("pairs"))
    ranks = total.select("pairs", ((F.col("pairs") + 1) / 2).cast("long").alias("_lo"),
                         (F.col("pairs") / 2 + 1).cast("long").alias("_hi"))
    picked = hist.crossJoin(F.broadcast(ranks)).agg(
        F.first("pairs").alias("pairs"),
        F.min(F.when(F.col("_upto") >= F.col("_lo"), F.col("txn_count"))).alias("_vlo"),
        F.min(F.when(F.col("_upto") >= F.col("_hi"), F.col("txn_count"))).alias("_vhi"))
    return total.crossJoin(picked.drop("pairs")).select(
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        ((F.col("_vlo") + F.col("_vhi")) / 2.0).alias("median_txn_count"))


def frequency_contingency(freq: DataFrame, median: DataFrame) -> DataFrame:
    """Pairs by arm and by ``txn_count >= median``; empty cells are 0.

    Rows are every combination of an arm present and a frequency level
    present, so the table has at most four cells.
    """
    cut = median.filter(F.col("median_txn_count").isNotNull())
    flagged = high_frequency_flag(freq, cut).select("ad_exposed", "high_freq")
    cells = flagged.groupBy("ad_exposed", "high_freq").agg(F.count(F.lit(1)).alias("_pairs"))
    arms = cells.select("ad_exposed").distinct()
    levels = cells.select("high_freq").distinct()
    grid = arms.crossJoin(levels)
    return grid.join(cells, ["ad_exposed", "high_freq"], "left").select(
        "ad_exposed", "high_freq", F.coalesce(F.col("_pairs"), F.lit(0)).cast("long").alias("pairs"))


def frequency_by_arm(freq: DataFrame) -> DataFrame:
    """Customer rows and mean purchases per customer in each arm."""
    return freq.groupBy("ad_exposed").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("txn_count").alias("mean_txn_count"))


def welch_t_test(fact: DataFrame, value: str = "total_amount", arm: str = "ad_exposed") -> DataFrame:
    """Two-sided unequal-variance t-test of ``value``, exposed minus organic.

    NULL values are skipped. The statistic, degrees of freedom and p-value
    are NULL when an arm has fewer than two values or both variances are 0.
    """
    x = F.col(value)
    exposed = F.col(arm) == F.lit(True)
    organic = F.col(arm) == F.lit(False)
    return _welch(fact.agg(
        F.count(F.when(exposed, x)).alias("n_exposed"),
        F.count(F.when(organic, x)).alias("n_organic"),
        F.sum(F.when(exposed, x)).alias("_s1"), F.sum(F.when(organic, x)).alias("_s0"),
        F.var_samp(F.when(exposed, x.cast("double"))).alias("_v1"),
        F.var_samp(F.when(organic, x.cast("double"))).alias("_v0")))


def customer_arm_sums(purchases: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Per customer (NULL too) and arm: purchases, order values, their sum and the sum of their squares.

    Both exposure tests follow from these, so the feed is read once. Sums of
    decimals are exact.
    """
    amount = F.col("total_amount")
    return purchases.groupBy(customer, "ad_exposed").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count(amount).alias("_n"), F.sum(amount).alias("_s"), F.sum(amount * amount).alias("_q"))


def welch_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`welch_t_test` of the purchases behind :func:`customer_arm_sums`."""
    columns = []
    for suffix, name, which in (("1", "exposed", F.col("ad_exposed")), ("0", "organic", ~F.col("ad_exposed"))):
        n, s, q = (F.sum(F.when(which, F.col(c))) for c in ("_n", "_s", "_q"))
        spread = q.cast("double") - s.cast("double") * s.cast("double") / n
        columns += [F.coalesce(n, F.lit(0)).alias(f"n_{name}"), s.alias(f"_s{suffix}"),
                    F.when(n > 1, F.greatest(spread, F.lit(0.0)) / (n - 1)).alias(f"_v{suffix}")]
    return _welch(sums.where("_n > 0").agg(*columns))


def _welch(stats: DataFrame) -> DataFrame:
    n1, n0 = F.col("n_exposed"), F.col("n_organic")
    m1 = F.when(n1 > 0, F.col("_s1").cast("double") / n1)
    m0 = F.when(n0 > 0, F.col("_s0").cast("double") / n0)
    a = F.col("_v1") / n1
    b = F.col("_v0") / n0
    valid = (n1 >= 2) & (n0 >= 2) & ((a + b) > 0)
    t = F.when(valid, (m1 - m0) / F.sqrt(a + b))
    df = F.when(valid, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n0 - 1)))
    staged = stats.select("n_exposed", "n_organic", m1.alias("mean_exposed"), m0.alias("mean_organic"),
                          t.alias("t_statistic"), df.alias("df"))
    return staged.withColumn("p_value", student_t_two_sided_p(F.col("t_statistic"), F.col("df")))


def chi_square_test(contingency: DataFrame, yates: bool = True) -> DataFrame:
    """Pearson chi-square test of independence on a long-form contingency table.

    ``contingency`` has columns ``ad_exposed``, ``high_freq`` and ``pairs``
    with empty cells present as 0. With one degree of freedom Yates'
    correction applies: each cell contributes max(|O - E| - 0.5, 0)^2 / E.
    One row or one column gives statistic 0 and p-value 1.
    """
    whole = Window.partitionBy()
    cells = (contingency
             .withColumn("_row", F.sum("pairs").over(Window.partitionBy("ad_exposed")))
             .withColumn("_col", F.sum("pairs").over(Window.partitionBy("high_freq")))
             .withColumn("_n", F.sum("pairs").over(whole))
             .withColumn("_rows", F.size(F.collect_set("ad_exposed").over(whole)))
             .withColumn("_cols", F.size(F.collect_set("high_freq").over(whole))))
    expected = F.col("_row").cast("double") * F.col("_col") / F.col("_n")
    dof = (F.col("_rows") - 1) * (F.col("_cols") - 1)
    diff = F.abs(F.col("pairs") - expected)
    corrected = F.greatest(diff - 0.5, F.lit(0.0)) if yates else diff
    term = F.when(dof == 1, corrected * corrected / expected).otherwise(diff * diff / expected)
    stat = cells.agg(F.sum(term).alias("_stat"), F.max(dof).alias("dof"), F.max("_n").alias("n"))
    statistic = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_stat"))
    return stat.select(statistic.alias("statistic"), F.col("dof").cast("int").alias("dof"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")) \
        .withColumn("p_value", chi_square_upper_p(F.col("statistic"), F.col("dof"))) \
        .select("statistic", "p_value", "dof", "n")


def channel_stats(fact: DataFrame, dim_campaign: DataFrame, baseline: str = "organic") -> DataFrame:
    """Purchases, revenue (0 when none) and mean order value per ad channel.

    A purchase's channel is its campaign's ad channel, or ``baseline`` when
    that is NULL (no campaign, an unknown one, or one without a channel).
    Fact rows are aggregated per campaign key first, so only one row per
    campaign meets the campaign dimension.
    """
    per_key = fact.groupBy("campaign_sk").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"))
    channels = dim_campaign.select("campaign_sk", F.col("channel").alias("_ad_channel"))
    labelled = per_key.join(channels, "campaign_sk", "left") \
        .withColumn("channel", F.coalesce(F.col("_ad_channel"), F.lit(baseline)))
    stats = labelled.groupBy("channel").agg(
        F.sum("_rows").cast("long").alias("txn_count"), F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"))
    return stats.select(
        "channel", "txn_count",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("double").alias("total_revenue"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_aov"))


def lift_by_channel(fact: DataFrame, dim_campaign: DataFrame, baseline: str = "organic") -> DataFrame:
    """:func:`channel_stats` with each channel's order-value lift over organic.

    ``lift_vs_organic_pct`` is rounded half-even to 2 places; the organic row
    has 0, and every lift is NULL without an organic row. The baseline is a
    single broadcast row. Rows are ordered by lift, highest first.
    """
    stats = channel_stats(fact, dim_campaign, baseline)
    base = stats.filter(F.col("channel") == baseline).select(F.col("avg_aov").alias("_base"))
    lifted = stats.join(F.broadcast(base), F.lit(True), "left")
    return lifted.select(
        "channel", "txn_count", "total_revenue", "avg_aov",
        round_even(relative_lift(F.col("avg_aov"), F.col("_base")), 2).alias("lift_vs_organic_pct"),
    ).orderBy(F.col("lift_vs_organic_pct").desc_nulls_last(), F.col("channel"))


def exposure_lift_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Exposed against organic order value per product category.

    Categories are taken as delivered (no case folding); purchases of an
    unknown product fall under a NULL category. Fact rows are first reduced
    to one row per (product, arm), so the product join never sees fact-sized
    input. ``lift_pct`` is round-even((exposed - organic) / organic x 100, 2),
    NULL when either arm is missing or the organic mean is 0.
    """
    per_product = fact.groupBy("product_sk", "ad_exposed").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"))
    labelled = per_product.join(dim_product.select("product_sk", "category"), "product_sk", "left")
    exposed = F.col("ad_exposed")
    stats = labelled.groupBy("category").agg(
        F.sum(F.when(exposed, F.col("_rows")).otherwise(0)).cast("long").alias("exposed_purchases"),
        F.sum(F.when(~exposed, F.col("_rows")).otherwise(0)).cast("long").alias("organic_purchases"),
        F.sum(F.when(exposed, F.col("_sum"))).alias("_se"), F.sum(F.when(exposed, F.col("_n"))).alias("_ne"),
        F.sum(F.when(~exposed, F.col("_sum"))).alias("_so"), F.sum(F.when(~exposed, F.col("_n"))).alias("_no"))
    e = F.when(F.col("_ne") > 0, F.col("_se").cast("double") / F.col("_ne"))
    o = F.when(F.col("_no") > 0, F.col("_so").cast("double") / F.col("_no"))
    return stats.select(
        "category", "exposed_purchases", "organic_purchases",
        e.alias("exposed_avg_order_value"), o.alias("organic_avg_order_value"),
        round_even(relative_lift(e, o), 2).alias("lift_pct"))


def repeat_purchase_after_exposure(fact: DataFrame, end: str = "2024-12-31", horizon_days: int = 30) -> DataFrame:
    """Share of purchase days followed by another purchase within ``horizon_days``.

    Purchases are reduced to customer-days first (at most one row per
    customer and calendar day), so the per-customer window that finds the
    next purchase day is bounded by the calendar even for a customer with a
    large share of all purchases. A customer-day counts for the exposed arm
    when it has an exposed purchase and for the organic arm when it has an
    organic one. Days later than ``end`` minus the horizon are left out,
    since their follow-up window is not fully observed. Descriptive only.
    """
    days = (fact.filter(F.col("customer_sk").isNotNull())
            .select("customer_sk", date_from_key("date_sk").alias("day"), "ad_exposed")
            .groupBy("customer_sk", "day")
            .agg(F.max(F.col("ad_exposed").cast("int")).alias("_exposed"),
                 F.max((~F.col("ad_exposed")).cast("int")).alias("_organic")))
    following = F.lead("day").over(Window.partitionBy("customer_sk").orderBy("day"))
    flagged = days.withColumn("_repeat", F.coalesce(F.datediff(following, F.col("day")) <= horizon_days,
                                                     F.lit(False)))
    observed = flagged.filter(F.col("day") <= F.date_sub(F.lit(end).cast("date"), horizon_days))
    arms = observed.select(F.explode(F.array(
        F.struct(F.lit(True).alias("ad_exposed"), (F.col("_exposed") == 1).alias("_in"), F.col("_repeat").alias("_r")),
        F.struct(F.lit(False).alias("ad_exposed"), (F.col("_organic") == 1).alias("_in"), F.col("_repeat").alias("_r"))
    )).alias("_a")).select("_a.*").filter(F.col("_in"))
    counted = arms.groupBy("ad_exposed").agg(F.count(F.lit(1)).alias("purchase_days"),
                                             F.count_if(F.col("_r")).alias("repeat_days"))
    return counted.withColumn("repeat_share", F.col("repeat_days") / F.col("purchase_days"))


def ab_test_results(welch: DataFrame, chi_square: DataFrame, by_arm: DataFrame,
                    alpha: float = 0.05) -> DataFrame:
    """Two-row report: the t-test on order value, then the chi-square test on frequency.

    Arm values are rounded half-even to 2 places, statistic and p-value to 4;
    lift comes from unrounded values; ``significant`` uses the unrounded p.
    """
    arms = by_arm.agg(
        F.max(F.when(F.col("ad_exposed"), F.col("mean_txn_count"))).alias("_fe"),
        F.max(F.when(~F.col("ad_exposed"), F.col("mean_txn_count"))).alias("_fo"))

    def row(test, metric, exposed, organic, statistic, p):
        return [F.lit(test).alias("test"), F.lit(metric).alias("metric"),
                round_even(exposed, 2).alias("exposed_value"), round_even(organic, 2).alias("organic_value"),
                round_even(relative_lift(exposed, organic), 2).alias("lift_pct"),
                round_even(statistic, 4).alias("statistic"), round_even(p, 4).alias("p_value"),
                F.coalesce(p < F.lit(alpha), F.lit(False)).alias("significant"),
                F.lit(0 if test.startswith("Welch") else 1).alias("_order")]

    t_row = welch.select(row("Welch t-test (AOV)", "Avg Order Value", F.col("mean_exposed"),
                             F.col("mean_organic"), F.col("t_statistic"), F.col("p_value")))
    c_row = chi_square.crossJoin(arms).select(
        row("Chi-square (purchase frequency)", "Txns per Customer", F.col("_fe"), F.col("_fo"),
            F.col("statistic"), F.col("p_value")))
    return t_row.unionByName(c_row).orderBy("_order").drop("_order")


def lift_report_display(summary: DataFrame, tests: DataFrame, channels: DataFrame) -> DataFrame:
    """Printable lines: the two arms, then the ad channels by lift.

    Takes :func:`exposure_summary`, :func:`ab_test_results` and
    :func:`lift_by_channel`. Exposed purchases have the t-test's lift.
    """
    welch = tests.where(F.col("test").startswith("Welch")).select(F.col("lift_pct").alias("_lift"))
    exposed = F.col("ad_exposed")
    arms = summary.join(F.broadcast(welch), F.lit(True), "left").select(
        F.lit("exposure").alias("section"), F.when(exposed, 1).otherwise(2).alias("position"), exposure_label(exposed).alias("label"),
        "txn_count", F.col("avg_order_value").cast("double").alias("value"), F.when(exposed, F.col("_lift")).alias("lift"))
    order = Window.orderBy(F.col("lift_vs_organic_pct").desc_nulls_last(), "channel")
    lines = arms.unionByName(channels.select(
        F.lit("channel").alias("section"), F.row_number().over(order).alias("position"), F.col("channel").alias("label"),
        "txn_count", F.col("avg_aov").alias("value"), F.col("lift_vs_organic_pct").alias("lift")))
    return lines.select("section", "position", "label", F.format_number("txn_count", 0).alias("purchases_label"),
                        fixed2_label("value").alias("order_value_label"), signed_percent("lift").alias("lift_label"))


def approx_median_frequency(freq: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate pooled median of ``txn_count`` (rank error about 1/accuracy)."""
    return freq.agg(F.count(F.lit(1)).alias("pairs"),
                    F.percentile_approx("txn_count", 0.5, accuracy).cast("long").alias("approx_median_txn_count"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of order value per arm, from mergeable quantile sketches."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sketched = (fact.filter(F.col("total_amount").isNotNull())
                .groupBy("ad_exposed")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("total_amount", qs, accuracy).alias("_values")))
    return sketched.select(
        "ad_exposed", F.posexplode("_values").alias("_i", "value"), "n") \
        .select("ad_exposed", ((F.col("_i") + 1) / 10.0).alias("quantile"), "n",
                F.col("value").cast("decimal(12,2)").alias("value"))
