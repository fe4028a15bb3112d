"""The daily jobs: load the star schema, run the three analyses and write
the five reports.

The load overwrites every table, so a rerun on the same inputs gives the
same tables. The analyses read the stored star schema and do not depend on
each other; the daily run submits them concurrently from separate threads,
and Spark schedules their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift import schemas
from adlift.operators import attribution, experiments, modeling, quality, warehouse
from adlift.plans.star import StarSchema, StoredStar
from adlift.session import shared_dir
from adlift.sources.csv_io import csv_scan, csv_sink
from adlift.sources.raw import RawTables, table_path
from adlift.sources.tables import write_table


def star_schema_load(star: StarSchema, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the five star tables and the quarantine, replacing earlier loads.

    Returns the table counts (read back from the written tables) and the
    exposure preview of the new fact.
    """
    star = star.with_stored_purchases()
    for name, df in star.tables().items():
        write_table(df, f"{out_dir}/{name}")
    write_table(star.quarantine, f"{out_dir}/quarantine")
    stored = StoredStar(star.spark, out_dir)
    counts = quality.table_counts(stored.tables())
    return counts, experiments.exposure_summary(stored.fact)


def attribution_report_job(star, report_dir: str, show: bool = True) -> DataFrame:
    """Both attribution models, written as the ``attribution_results`` report.

    Shows the top five campaigns per model with display labels. Linear
    credit totals fall below exposed revenue by design.
    """
    shared_dir(star.spark)
    results = attribution.attribution_from_pairs(star.exposed_pairs().checkpoint(), star.dim_campaign)
    path = f"{report_dir}/attribution_results"
    csv_sink(results, path, single_file=True)
    written = read_report(star.spark, path, results.schema)
    if show:
        attribution.top_campaign_display(attribution.top_campaigns(written)).show(truncate=False)
    return written


def ab_test_report_job(star, report_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch t-test, chi-square test and lift by channel; writes two reports."""
    lift = experiments.lift_by_channel(star.facts, star.dim_campaign)
    csv_sink(lift, f"{report_dir}/lift_by_channel", single_file=True)
    shared_dir(star.spark)
    freq = experiments.customer_frequency(star.facts).checkpoint()
    contingency = experiments.frequency_contingency(freq, experiments.median_frequency(freq))
    report = experiments.ab_test_results(experiments.welch_t_test(star.facts),
                                         experiments.chi_square_test(contingency),
                                         experiments.frequency_by_arm(freq), alpha)
    path = f"{report_dir}/ab_test_results"
    csv_sink(report, path, single_file=True)
    return read_report(star.spark, path, report.schema)


@dataclass
class ModelReports:
    """What the model job hands back: holdout AUCs, the per-class report and the test size."""

    comparison: DataFrame
    classification: DataFrame
    test_rows: int


def exposure_model_job(star, report_dir: str, seed: int = 42) -> ModelReports:
    """Fit both exposure models once, score the holdout and write the reports."""
    spark = star.spark
    shared_dir(spark)
    joined = warehouse.model_star_join(star.facts, star.dim_customer, star.dim_date, star.dim_product).checkpoint()
    features = spark.read.parquet(_stash(modeling.exposure_features(joined, modeling.label_encoding(joined)),
                                         f"{report_dir}/_features"))
    models = modeling.ExposureModels.fit(features, seed=seed)
    stored = spark.read.parquet(_stash(models.scored_test(), f"{report_dir}/_holdout_scores"))
    results = modeling.model_results(stored)
    csv_sink(results, f"{report_dir}/model_results")
    csv_sink(modeling.feature_importance(spark, models.boosted), f"{report_dir}/feature_importance",
             single_file=True)
    classification = modeling.classification_report(
        stored.withColumn("lr_class", (F.col("lr_pred_prob") > 0.5).cast("int")),
        {"logistic_regression": ("lr_class", "label"), "gradient_boosting": ("gb_predicted", "label")})
    csv_sink(classification, f"{report_dir}/classification_report", single_file=True)
    comparison = modeling.model_comparison(stored)
    return ModelReports(comparison=comparison, classification=classification,
                        test_rows=stored.count())


def _stash(df: DataFrame, path: str) -> str:
    """Write an intermediate once so several reports read it without refitting."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written report back with its declared column types."""
    return csv_scan(spark, path, schema)


def daily_measurement_run(spark: SparkSession, raw_dir: str, out_dir: str,
                          minimums: dict[str, int] | None = None,
                          start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Gate the extracts, rebuild the star schema, run the analyses, write five reports.

    Stops with :class:`InputGateError`, writing nothing, when any extract is
    missing or short. Returns one row per report with its row count.
    """
    paths = {name: table_path(raw_dir, name) for name in schemas.RAW_TABLES}
    gate = quality.raw_input_gate(spark, paths, minimums)
    failures = quality.gate_failures(gate)
    if failures:
        raise quality.InputGateError(failures)
    star = StarSchema(spark, RawTables.read(spark, raw_dir), start, end)
    star_dir, report_dir = f"{out_dir}/star", f"{out_dir}/reports"
    star_schema_load(star, star_dir)
    stored = StoredStar(spark, star_dir)
    with ThreadPoolExecutor(max_workers=3) as pool:
        attr = pool.submit(attribution_report_job, stored, report_dir, False)
        ab = pool.submit(ab_test_report_job, stored, report_dir)
        model = pool.submit(exposure_model_job, stored, report_dir)
        attr.result()
        ab.result()
        model.result()
    names = ["attribution_results", "lift_by_channel", "ab_test_results", "feature_importance", "model_results"]
    counts = [spark.read.options(header="true", multiLine="true", escape='"').csv(f"{report_dir}/{name}")
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
              for name in names]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
