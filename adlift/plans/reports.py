"""Report queries over a folder of raw extracts.

Every function takes a SparkSession and the folder holding the raw
extracts (``shoppers``, ``products``, ``campaigns`` and ``purchases`` as
Parquet) and returns the query's result as a DataFrame. Queries that write
tables or reports write them under a fresh folder inside the session's
shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift import schemas
from adlift.operators import attribution as attr
from adlift.operators import audiences, history, journeys, lift, standards
from adlift.operators import experiments as exp
from adlift.operators import modeling as mdl
from adlift.operators import quality as qa
from adlift.operators import warehouse as wh
from adlift.plans import jobs
from adlift.plans.star import StarSchema, StoredStar
from adlift.session import run_folder, shared_dir
from adlift.sources import csv_io
from adlift.sources.raw import RawTables, table_path
from adlift.sources.tables import append_once, sql_scan, write_table
from adlift.streaming import purchases as stream
from adlift.streaming.totals import PurchaseTotals


def _star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema.from_dir(spark, data_dir)


def _frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per (customer, arm), checkpointed: the median, the
    contingency table and the arm means all read it."""
    shared_dir(spark)
    return _star(spark, data_dir).customer_frequency().checkpoint()


# Warehouse build -----------------------------------------------------------

def conform_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every transaction, typed to warehouse types."""
    return _star(spark, data_dir).current_purchases


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    star = _star(spark, data_dir)
    dim = {"dim_customer": star.customers, "dim_product": star.products, "dim_campaign": star.campaigns}[name]
    out = run_folder(spark, name)
    write_table(dim.table, f"{out}/{name}")
    write_table(dim.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/{name}")


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with dense keys; rejected shopper rows are quarantined."""
    return _dimension(spark, data_dir, "dim_customer")


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with dense keys; rejected catalogue rows are quarantined."""
    return _dimension(spark, data_dir, "dim_product")


def dim_campaign_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign dimension with dense keys; rejected campaign rows are quarantined."""
    return _dimension(spark, data_dir, "dim_campaign")


def extract_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four extracts in their standard spelling; returns what was repaired per column."""
    raw = RawTables.read(spark, data_dir).as_dict()
    out = run_folder(spark, "standard")
    write_table(standards.unknown_ids(raw), f"{out}/unknown_ids")
    repairs = spark.read.parquet(f"{out}/unknown_ids")
    for name, table in standards.standardise(raw, repairs).items():
        write_table(table, table_path(out, name))
    return standards.standardisation_report(raw, repairs)


def transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, order-preserving key for every distinct transaction id in the feed."""
    return wh.transaction_keys(RawTables.read(spark, data_dir).purchases)


def fact_transactions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase fact, written with its date quarantine; returns the written fact."""
    star = _star(spark, data_dir).with_stored_purchases()
    out = run_folder(spark, "fact_transactions")
    write_table(star.fact, f"{out}/fact_transactions")
    write_table(star.quarantined_purchases, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/fact_transactions")


def line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-based unit price and order value next to the delivered ones."""
    star = _star(spark, data_dir)
    return wh.line_pricing(star.current_purchases, star.dim_product)


def exposure_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """First running campaign, in id order, on each purchase's day."""
    star = _star(spark, data_dir)
    return wh.exposure_tagging(star.current_purchases, star.dim_campaign)


def fact_with_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their campaign's attributes and ad channel."""
    return _star(spark, data_dir).fact_with_campaign


def model_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with customer, day and product attributes for modelling."""
    star = _star(spark, data_dir)
    return wh.model_star_join(star.dated_purchases, star.customers.rows, star.dim_date, star.products.rows)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five star tables and the quarantine; returns the table counts."""
    counts, preview = jobs.star_schema_load(_star(spark, data_dir), run_folder(spark, "star"))
    preview.show()
    return counts


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star-schema table."""
    return qa.table_counts(_star(spark, data_dir).contents())


#: Purchases, customers and revenue by month, region, category and ad channel, with all subtotals.
#: A customer must count once in every total. So each customer's first row is marked per month, category, channel and
#: any mix of them; the marks then only add up, and all groupings come from the few sums in ``cells``. A customer has
#: one region, which needs no marks of its own.
DASHBOARD_CUBE = """
WITH sums AS (
  SELECT d.month, c.region, p.category, coalesce(m.channel, 'organic') AS channel, f.customer_sk,
         count(*) AS purchases, count_if(f.ad_exposed) AS exposed_purchases, sum(f.total_amount) AS revenue
  FROM fact_transactions f
  JOIN dim_date d ON f.date_sk = d.date_sk
  LEFT JOIN dim_customer c ON f.customer_sk = c.customer_sk
  LEFT JOIN dim_product p ON f.product_sk = p.product_sk
  LEFT JOIN dim_campaign m ON f.campaign_sk = m.campaign_sk
  GROUP BY 1, 2, 3, 4, 5
), marked AS (
  SELECT *, customer_sk IS NOT NULL AS known,
         row_number() OVER (PARTITION BY customer_sk ORDER BY month, category, channel) AS any_row,
         row_number() OVER (PARTITION BY customer_sk, month ORDER BY category, channel) AS in_month,
         row_number() OVER (PARTITION BY customer_sk, month, category ORDER BY channel) AS in_month_category,
         row_number() OVER (PARTITION BY customer_sk, category ORDER BY channel, month) AS in_category,
         row_number() OVER (PARTITION BY customer_sk, category, channel ORDER BY month) AS in_category_channel,
         row_number() OVER (PARTITION BY customer_sk, channel ORDER BY month, category) AS in_channel,
         row_number() OVER (PARTITION BY customer_sk, channel, month ORDER BY category) AS in_month_channel
  FROM sums
), cells AS (
  SELECT month, region, category, channel,
         sum(purchases) AS purchases, sum(exposed_purchases) AS exposed_purchases, sum(revenue) AS revenue,
         count_if(known) AS in_all, count_if(known AND any_row = 1) AS any_row, count_if(known AND in_month = 1) AS in_month,
         count_if(known AND in_month_category = 1) AS in_month_category, count_if(known AND in_category = 1) AS in_category,
         count_if(known AND in_category_channel = 1) AS in_category_channel, count_if(known AND in_channel = 1) AS in_channel,
         count_if(known AND in_month_channel = 1) AS in_month_channel
  FROM marked
  GROUP BY 1, 2, 3, 4
)
SELECT month, region, category, channel,
       grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, grouping(channel) = 1 AS all_channels,
       sum(purchases) AS purchases, sum(exposed_purchases) AS exposed_purchases,
       CASE 4 * grouping(month) + 2 * grouping(category) + grouping(channel)
         WHEN 0 THEN sum(in_all) WHEN 1 THEN sum(in_month_category) WHEN 2 THEN sum(in_month_channel) WHEN 3 THEN sum(in_month)
         WHEN 4 THEN sum(in_category_channel) WHEN 5 THEN sum(in_category) WHEN 6 THEN sum(in_channel) ELSE sum(any_row)
       END AS customers,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS revenue
FROM cells
GROUP BY CUBE(month, region, category, channel)
"""


def dashboard_sql_cube(spark: SparkSession, data_dir: str, query: str = DASHBOARD_CUBE) -> DataFrame:
    """Any SQL query over the five star tables by name; by default the dashboard's cube."""
    return sql_scan(spark, query, _star(spark, data_dir).tables(numbered=False))


# Attribution ---------------------------------------------------------------

def campaigns_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct campaigns that reached each exposed customer."""
    return attr.campaigns_per_customer(_star(spark, data_dir).exposed_pairs())


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-touch credit, order value and ROAS per campaign."""
    star = _star(spark, data_dir)
    return attr.last_touch_attribution(star.facts_with("campaign_sk"), star.dim_campaign)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear credit per campaign (own campaign only, as specified)."""
    star = _star(spark, data_dir)
    return attr.linear_from_pairs(star.exposed_pairs(), star.dim_campaign)


def _attribution_results(star) -> DataFrame:
    shared_dir(star.spark)
    return attr.attribution_from_pairs(star.exposed_pairs().checkpoint(), star.dim_campaign)


def attribution_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models in one report, written as headed CSV; returns the report."""
    report = _attribution_results(_star(spark, data_dir))
    path = f"{run_folder(spark, 'reports')}/attribution_results"
    csv_io.csv_sink(report, path, single_file=True)
    return jobs.read_report(spark, path, report.schema)


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five campaigns by attributed revenue under each model."""
    return attr.top_campaigns(_attribution_results(_star(spark, data_dir)))


def top_campaign_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable labels for the top campaigns."""
    return attr.top_campaign_display(attr.top_campaigns(_attribution_results(_star(spark, data_dir))))


def campaign_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases inside each campaign's window and the share exposed to it."""
    star = _star(spark, data_dir)
    return attr.campaign_window_reach(star.campaigns.rows, star.dated_purchases)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct exposed customers per campaign."""
    return attr.approx_campaign_reach(_star(spark, data_dir).fact_with_campaign)


def campaign_daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running last-touch revenue and ROAS per campaign."""
    star = _star(spark, data_dir)
    return attr.campaign_daily_roas(star.facts_with("campaign_sk"), star.dim_campaign)


def audience_reach_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed customers per campaign and loyalty tier against the campaign's audience."""
    star = _star(spark, data_dir)
    return attr.audience_reach_by_tier(star.exposed_pairs(), star.dim_customer, star.dim_campaign)


def campaign_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, reached customers and gross profit that each campaign's budget bought."""
    star = _star(spark, data_dir)
    return attr.campaign_profit(star.facts_with("customer_sk", "product_sk", "campaign_sk"), star.dim_campaign,
                                star.dim_product)


def journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase shared among the campaigns that recently reached its buyer."""
    star = _star(spark, data_dir)
    return journeys.journey_attribution(star.facts_with("customer_sk", "campaign_sk"), star.dim_campaign)


def new_to_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers each campaign won for brands that they hadn't bought before."""
    star = _star(spark, data_dir)
    return journeys.new_to_brand_report(star.facts_with("customer_sk", "product_sk", "campaign_sk"), star.dim_product,
                                        star.dim_campaign)


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that each pair of campaigns both reached."""
    return audiences.campaign_overlap(_star(spark, data_dir).reached_pairs())


#: The first of each month, from a month after the date range begins to the day after it ends.
REPORT_DATES = [*(dt.date(2024, month, 1) for month in range(2, 13)), dt.date(2025, 1, 1)]


def campaign_report_history(spark: SparkSession, data_dir: str, dates: list[dt.date] = REPORT_DATES,
                            history_path: str | None = None) -> DataFrame:
    """Each month's campaign report as known at the time, next to what the feed says now.

    Reports are appended to the table at ``history_path`` (by default a new
    one), which takes each date once. Returns the stored reports of ``dates``.
    """
    star = _star(spark, data_dir)
    shared_dir(spark)
    figures = history.campaign_figures(star.raw.purchases, star.campaigns.rows, dates, star.start).checkpoint()
    reported = ["report_date", "campaign_id", "reported_purchases", "reported_revenue"]
    stored = append_once(figures.select(reported), history_path or f"{run_folder(spark, 'history')}/campaign_reports", "report_date")
    settled = figures.select("report_date", "campaign_id", "settled_purchases", "settled_revenue")
    return stored.select(reported).join(settled, ["report_date", "campaign_id"])


def attribution_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, write the attribution report and show the top five per model."""
    star_dir = run_folder(spark, "star")
    jobs.star_schema_load(_star(spark, data_dir), star_dir)
    return jobs.attribution_report_job(StoredStar(spark, star_dir), run_folder(spark, "reports"))


# Exposure experiments ------------------------------------------------------

def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, average order value and revenue per exposure arm."""
    return exp.exposure_summary(_star(spark, data_dir).facts_with())


def exposure_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the exposure split."""
    return exp.exposure_overview(_star(spark, data_dir).facts_with())


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per (customer, arm)."""
    return _frequency(spark, data_dir)


def median_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pooled median purchases per (customer, arm)."""
    return exp.median_frequency(_frequency(spark, data_dir))


def frequency_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs by arm and high/low frequency."""
    freq = _frequency(spark, data_dir)
    return exp.frequency_contingency(freq, exp.median_frequency(freq))


def frequency_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchases per customer in each arm."""
    return exp.frequency_by_arm(_frequency(spark, data_dir))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of order value, exposed minus organic."""
    return exp.welch_t_test(_star(spark, data_dir).facts_with())


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of exposure arm against high/low purchase frequency."""
    freq = _frequency(spark, data_dir)
    return exp.chi_square_test(exp.frequency_contingency(freq, exp.median_frequency(freq)))


def lift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad channel order-value lift over organic, written as headed CSV."""
    star = _star(spark, data_dir)
    report = exp.lift_by_channel(star.facts_with("campaign_sk"), star.dim_campaign)
    path = f"{run_folder(spark, 'reports')}/lift_by_channel"
    csv_io.csv_sink(report, path, single_file=True)
    return jobs.read_report(spark, path, report.schema)


def exposure_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed against organic order value per product category."""
    star = _star(spark, data_dir)
    return exp.exposure_lift_by_category(star.facts_with("product_sk"), star.dim_product)


def matched_exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed against organic order value on the same days and in the same categories."""
    return lift.matched_exposure_lift(_star(spark, data_dir).categorised_purchases())


def campaign_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in each campaign's category against the period before it and the other categories."""
    star = _star(spark, data_dir)
    return lift.campaign_sales_lift(star.categorised_purchases(), star.campaigns.rows, star.start, star.end)


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, spend, favourite category and value decile of every customer."""
    star = _star(spark, data_dir)
    return audiences.customer_value_profile(star.categorised_purchases(), star.customers.rows)


def repeat_purchase_after_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exposed and of organic purchase days followed by another purchase within 30 days."""
    star = _star(spark, data_dir)
    return exp.repeat_purchase_after_exposure(star.facts_with("customer_sk"), star.end)


def _ab_test_results(star) -> DataFrame:
    shared_dir(star.spark)
    sums = exp.customer_arm_sums(star.dated_purchases).checkpoint()
    freq = star.keyed_customers(sums).checkpoint()
    contingency = exp.frequency_contingency(freq, exp.median_frequency(freq))
    return exp.ab_test_results(exp.welch_from_sums(sums), exp.chi_square_test(contingency),
                               exp.frequency_by_arm(freq))


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-row test report, written as headed CSV."""
    report = _ab_test_results(_star(spark, data_dir))
    path = f"{run_folder(spark, 'reports')}/ab_test_results"
    csv_io.csv_sink(report, path, single_file=True)
    return jobs.read_report(spark, path, report.schema)


def lift_report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable comparison of the two arms and of the ad channels."""
    star = _star(spark, data_dir)
    return exp.lift_report_display(exp.exposure_summary(star.facts_with()), _ab_test_results(star),
                                   exp.lift_by_channel(star.facts_with("campaign_sk"), star.dim_campaign))


def ab_test_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then write lift_by_channel and ab_test_results."""
    star_dir = run_folder(spark, "star")
    jobs.star_schema_load(_star(spark, data_dir), star_dir)
    return jobs.ab_test_report_job(StoredStar(spark, star_dir), run_folder(spark, "reports"))


def approx_median_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pooled median purchases per (customer, arm)."""
    return exp.approx_median_frequency(_frequency(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order-value deciles per arm."""
    return exp.approx_order_value_quantiles(_star(spark, data_dir).facts_with())


# Exposure models -----------------------------------------------------------

_MODEL_CACHE: dict[tuple, mdl.ExposureModels] = {}


def _star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling join, stored: the label codes and the features both read it."""
    stored = f"{run_folder(spark, 'model_rows')}/model_rows"
    write_table(model_star_join(spark, data_dir), stored)
    return spark.read.parquet(stored)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _star_join(spark, data_dir)
    return mdl.exposure_features(joined, mdl.label_encoding(joined))


def _models(spark: SparkSession, data_dir: str) -> mdl.ExposureModels:
    """Both models, fitted once per session for the same feature rows.

    The key is a digest of the rows, so changed extracts give new models.
    """
    stored = f"{run_folder(spark, 'features')}/features"
    _features(spark, data_dir).write.parquet(stored)
    features = spark.read.parquet(stored)
    digest = features.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*features.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, *digest)
    if key not in _MODEL_CACHE:
        _MODEL_CACHE[key] = mdl.ExposureModels.fit(features)
    return _MODEL_CACHE[key]


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical integer codes for loyalty tier and product category."""
    return mdl.label_encoding(model_star_join(spark, data_dir))


def exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-feature matrix with the 0/1 exposure label."""
    return _features(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact stratified 80/20 split of the feature rows."""
    return mdl.stratified_split(_features(spark, data_dir))


def exposure_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-penalised logistic regression."""
    return mdl.logistic_coefficients(spark, _models(spark, data_dir).logistic)


def exposure_boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree probabilities and classes for the holdout rows."""
    models = _models(spark, data_dir)
    scored = mdl.score(models.test_rows(), boosted=models.boosted)
    return scored.select("transaction_id", "label", "gb_pred_prob", F.col("gb_predicted").cast("int"))


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each feature alone as a score for exposure."""
    return mdl.feature_auc_screen(_features(spark, data_dir))


def model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout features, label and both models' probabilities, written as headed CSV."""
    report = mdl.model_results(_models(spark, data_dir).scored_test())
    path = f"{run_folder(spark, 'reports')}/model_results"
    csv_io.csv_sink(report, path)
    return jobs.read_report(spark, path, report.schema)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of both models on the holdout."""
    scored = _models(spark, data_dir).scored_test().withColumn(
        "lr_class", (F.col("lr_pred_prob") > 0.5).cast("int"))
    return mdl.classification_report(scored, {"logistic_regression": ("lr_class", "label"),
                                              "gradient_boosting": ("gb_predicted", "label")})


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the features in the boosted model, written as headed CSV."""
    report = mdl.feature_importance(spark, _models(spark, data_dir).boosted)
    path = f"{run_folder(spark, 'reports')}/feature_importance"
    csv_io.csv_sink(report, path, single_file=True)
    return jobs.read_report(spark, path, report.schema)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout AUC of both models."""
    return mdl.model_comparison(_models(spark, data_dir).scored_test())


def exposure_model_backtest(spark: SparkSession, data_dir: str, quarters: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """AUC of both models on each quarter, fitted on the quarters before it; writes the scored rows."""
    out = run_folder(spark, "backtest")
    write_table(_features(spark, data_dir), f"{out}/features")
    features = spark.read.parquet(f"{out}/features")

    def test(quarter: int) -> str:
        write_table(mdl.backtest_quarter(features, quarter), f"{out}/scored/{quarter}")
        return f"{out}/scored/{quarter}"

    # The fits don't depend on each other, and many of their jobs are short.
    with ThreadPoolExecutor(max_workers=3) as pool:
        scored = spark.read.parquet(*pool.map(test, quarters))
    return mdl.backtest_report(features, scored, quarters)


def exposure_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' probabilities and classes for every feature row."""
    return _models(spark, data_dir).scored_all().select(
        "transaction_id", "label", "lr_pred_prob", "gb_pred_prob", "lr_predicted", "gb_predicted")


def exposure_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, fit both models once and write their reports."""
    star_dir = run_folder(spark, "star")
    jobs.star_schema_load(_star(spark, data_dir), star_dir)
    reports = jobs.exposure_model_job(StoredStar(spark, star_dir), run_folder(spark, "reports"))
    reports.classification.show(truncate=False)
    return reports.comparison


def daily_measurement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run: gate, load, three analyses, five reports."""
    return jobs.daily_measurement_run(spark, data_dir, run_folder(spark, "daily"))


# Data quality --------------------------------------------------------------

def raw_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence and minimum size of each raw extract."""
    return qa.raw_input_gate(spark, {name: table_path(data_dir, name) for name in schemas.RAW_TABLES})


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated natural keys in the raw extracts."""
    return qa.key_violations(RawTables.read(spark, data_dir).as_dict())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign ids on current purchases that match no extract row."""
    raw = RawTables.read(spark, data_dir)
    return qa.orphan_keys(raw.as_dict() | {"purchases": wh.conform_purchases(raw.purchases)})


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values over their length limit or decimal precision."""
    return qa.type_violations(RawTables.read(spark, data_dir).as_dict())


def purchase_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once."""
    return qa.purchase_duplicates(RawTables.read(spark, data_dir).purchases)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of feed arrival lag in days."""
    return qa.arrival_lag_profile(RawTables.read(spark, data_dir).purchases)


def feed_health_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival days on which the feed came short, swollen or with emptied columns."""
    return qa.feed_health_watch(RawTables.read(spark, data_dir).purchases)


def exposure_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure flag against campaign id on current purchases."""
    raw = RawTables.read(spark, data_dir)
    return qa.exposure_flag_consistency(wh.conform_purchases(raw.purchases), raw.campaigns)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and keys per source table and reason."""
    return qa.quarantine_summary(_star(spark, data_dir).quarantine)


# Sources -------------------------------------------------------------------

def csv_extract_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw extract as headed CSV, read it back by header name, compare."""
    raw = RawTables.read(spark, data_dir)
    out = run_folder(spark, "extracts")
    frames = []
    for name, df in raw.as_dict().items():
        path = f"{out}/{name}"
        csv_io.csv_sink(df, path)
        back = csv_io.csv_scan(spark, path, schemas.RAW_TABLES[name])
        frames.append(csv_io.roundtrip_mismatches(df, back).select(F.lit(name).alias("table_name"), "*"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# Streaming -----------------------------------------------------------------

def _stream_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, stream.PurchaseVersionLog, str]:
    star = _star(spark, data_dir)
    root = run_folder(spark, "purchase_stream")
    dims = {}
    for name, df in (("dim_customer", star.dim_customer), ("dim_product", star.dim_product),
                     ("dim_campaign", star.dim_campaign)):
        write_table(df, f"{root}/{name}")
        dims[name] = spark.read.parquet(f"{root}/{name}")
    log = stream.PurchaseVersionLog(spark, f"{root}/fact", dims["dim_customer"], dims["dim_product"],
                                    dims["dim_campaign"], star.start, star.end)
    source = stream.stored_purchase_stream(spark, data_dir)
    return source, log, f"{root}/checkpoint"


def purchase_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the fact table with newest-version upserts."""
    return stream.purchase_stream_load(*_stream_log(spark, data_dir))


def _live_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PurchaseTotals, str]:
    root = run_folder(spark, "purchase_totals")
    return stream.stored_purchase_stream(spark, data_dir), PurchaseTotals(spark, f"{root}/totals"), f"{root}/checkpoint"


def streaming_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure summary kept current by the purchase stream."""
    return stream.streaming_exposure_summary(*_live_totals(spark, data_dir))


def streaming_last_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-touch campaign revenue kept current by the purchase stream."""
    source, totals, checkpoint = _live_totals(spark, data_dir)
    return stream.streaming_last_touch_revenue(source, totals, _star(spark, data_dir).dim_campaign, checkpoint)


def daily_purchases_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late-only transactions per purchase day, from the stream."""
    root = run_folder(spark, "lateness")
    source = stream.stored_purchase_stream(spark, data_dir)
    return stream.daily_purchases_with_lateness(source, stream.LatenessLog(spark, f"{root}/pairs"),
                                                f"{root}/checkpoint")


def purchase_upsert_merge(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Build the fact from purchases ingested before ``cutoff``, then merge the rest."""
    source, log, _checkpoint = _stream_log(spark, data_dir)
    purchases = RawTables.read(spark, data_dir).purchases
    cut = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    before = F.col("ingested_at") < F.timestamp_micros(F.lit(int(cut.timestamp() * 1_000_000)))
    log.apply_batch(purchases.filter(before), 0)
    log.apply_batch(purchases.filter(~before), 1)
    return log.fact()
