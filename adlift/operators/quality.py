"""Data-quality checks over raw extracts and the loaded star schema.

Each check returns a table of counts or breaches; the caller decides
whether to stop. Checks that count per key aggregate before any join, so a
key that holds a large share of rows is reduced to one row first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift import schemas
from adlift.functions.dates import utc_date
from adlift.operators.standards import extract_ids, foreign_ids


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


GATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("min_rows", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
])


class InputGateError(RuntimeError):
    """Raised when one or more raw extracts are missing or too short."""

    def __init__(self, failures: list[tuple[str, int, str]]):
        self.failures = failures
        detail = ", ".join(f"{name}: {status} (minimum {minimum})" for name, minimum, status in failures)
        super().__init__(f"raw input gate failed: {detail}")


def raw_input_gate(spark: SparkSession, paths: dict[str, str],
                   minimums: dict[str, int] | None = None) -> DataFrame:
    """Status of each expected extract: 'missing', 'too_few_rows' or 'ok'.

    Counting stops at the minimum (``limit`` is pushed into the scan), and
    every input is checked, so all failures are reported together.
    """
    minimums = dict(schemas.MIN_ROWS if minimums is None else minimums)
    rows = []
    for name, minimum in minimums.items():
        path = paths.get(name)
        try:
            if path is None:
                raise FileNotFoundError(name)
            seen = spark.read.parquet(path).limit(int(minimum)).count()
            status = "ok" if seen >= minimum else "too_few_rows"
        except FileNotFoundError:
            status = "missing"
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            status = "missing"
        rows.append((name, int(minimum), status))
    return spark.createDataFrame(rows, GATE_SCHEMA)


def gate_failures(gate: DataFrame) -> list[tuple[str, int, str]]:
    """The failing rows of a gate report (at most one per expected input)."""
    return [(r.table_name, r.min_rows, r.status) for r in gate.filter(F.col("status") != "ok").collect()]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL natural keys and keys on more than one row, per raw table.

    For a repeated key, ``distinct_versions`` counts distinct whole rows
    (1 means exact repeats only). Rows are first grouped on the whole row,
    which collapses copies map-side, then per key.
    """
    frames = []
    for name, df in raw.items():
        spec = schemas.RAW_TABLES[name]
        cols = spec.column_names
        versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(spec.key).agg(F.sum("_copies").alias("row_count"),
                                                 F.count(F.lit(1)).alias("_versions"))
        frames.append(per_key.filter(F.col(spec.key).isNull() | (F.col("row_count") > 1)).select(
            F.lit(name).alias("table_name"),
            F.when(F.col(spec.key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("rule"),
            F.col(spec.key).alias("key_value"),
            F.col("row_count").cast("long").alias("row_count"),
            F.when(F.col(spec.key).isNotNull(), F.col("_versions")).cast("long").alias("distinct_versions")))
    return _union(frames)


def orphan_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign ids on purchases that match no extract row exactly, with their rows."""
    unknown = foreign_ids(raw["purchases"]).join(extract_ids(raw), ["column_name", "value"], "left_anti")
    return unknown.select(F.col("column_name").alias("fk_column"), F.col("value").alias("key_value"), F.col("rows").alias("row_count"))


def _digits(col):
    """Digits a decimal value needs at its table's 2-place scale."""
    unscaled = F.abs(col.cast("decimal(38,2)") * 100).cast("decimal(38,0)").cast("string")
    return F.length(unscaled)


def type_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Values over their length limit or beyond their decimal precision.

    One scan per table computes every check; the wide result is unpivoted
    into one row per breaching column.
    """
    frames = []
    for name, df in raw.items():
        spec = schemas.RAW_TABLES[name]
        checks = []
        for column in spec.column_names:
            if column in spec.max_length:
                checks.append((column, "too_long", spec.max_length[column], F.length(F.col(column))))
            elif column in spec.decimals:
                checks.append((column, "out_of_precision", spec.decimals[column][0], _digits(F.col(column))))
        aggs = []
        for i, (column, _rule, limit, measure) in enumerate(checks):
            aggs.append(F.count_if(measure > limit).alias(f"_n{i}"))
            aggs.append(F.max(measure).alias(f"_m{i}"))
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                     F.lit(limit).alias("max_allowed"), F.col(f"_n{i}").alias("violation_count"),
                     F.col(f"_m{i}").cast("int").alias("max_seen"))
            for i, (column, rule, limit, _m) in enumerate(checks)]))
        frames.append(wide.select(stacked.alias("_c")).select(F.lit(name).alias("table_name"), "_c.*")
                      .filter(F.col("violation_count") > 0))
    return _union(frames).select("table_name", "column_name", "rule", F.col("max_allowed").cast("int"),
                                 F.col("violation_count").cast("long"), "max_seen")


def purchase_duplicates(purchases: DataFrame) -> DataFrame:
    """Transactions delivered more than once: exact re-deliveries versus corrections.

    Rows of a transaction with the same ``ingested_at`` are copies, so only
    these two columns are read and shuffled.
    """
    versions = purchases.groupBy("transaction_id", "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return per_id.filter(F.col("deliveries") > 1).withColumn("corrected", F.col("distinct_versions") > 1)


def arrival_lag_profile(purchases: DataFrame) -> DataFrame:
    """Rows per whole-day arrival lag and the cumulative share up to each lag.

    The lag is the UTC date of ``ingested_at`` minus the date of
    ``transaction_date``. The histogram has one row per distinct lag, so the
    running-share window runs over a handful of rows.
    """
    lag = F.datediff(utc_date("ingested_at"), F.to_date("transaction_date")).cast("int")
    hist = purchases.select(lag.alias("lag_days")).groupBy("lag_days").agg(F.count(F.lit(1)).alias("row_count"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return hist.select("lag_days", "row_count",
                       (F.sum("row_count").over(upto) / F.sum("row_count").over(everything)).alias("cumulative_share"))


def exposure_flag_consistency(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Current purchases per (ad_exposed, campaign state) and whether that pair is consistent."""
    per_id = current.groupBy("ad_exposed", "campaign_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = campaigns.select(F.col("campaign_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    labelled = per_id.join(known, per_id["campaign_id"] == known["_known"], "left").select(
        "ad_exposed", "_rows",
        F.when(F.col("campaign_id").isNull(), F.lit("none"))
         .when(F.col("_known").isNotNull(), F.lit("known")).otherwise(F.lit("unknown")).alias("campaign_state"))
    out = labelled.groupBy("ad_exposed", "campaign_state").agg(F.sum("_rows").cast("long").alias("row_count"))
    consistent = ((F.col("ad_exposed") & (F.col("campaign_state") == "known"))
                  | (~F.col("ad_exposed") & (F.col("campaign_state") == "none")))
    return out.withColumn("consistent", consistent)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows and distinct natural keys per (source table, reason)."""
    return quarantine.groupBy(F.col("source_table"), F.col("reason")).agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("natural_key").alias("rejected_keys"))


#: Columns whose filled share the feed watch follows.
WATCHED_COLUMNS = ("customer_id", "product_id", "quantity", "total_amount", "channel", "ad_exposed")


def feed_health_watch(purchases: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Rows and filled columns of the feed per arrival day, against the four same weekdays before.

    ``expected`` is the median of the values 7, 14, 21 and 28 days earlier, and
    ``alert`` marks values that differ from it by more than ``tolerance`` of it.
    Days without rows are listed too: their count is 0 and their shares are
    NULL. ``campaign_id`` is watched among exposed rows only. Rows without an
    arrival time are on no day. The feed is read once, for one row per day.
    """
    daily = purchases.groupBy(utc_date("ingested_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("ad_exposed").alias("exposed"),
        F.count_if(F.col("ad_exposed") & F.col("campaign_id").isNotNull()).alias("campaign_id"),
        *(F.count(c).alias(c) for c in WATCHED_COLUMNS)).where("arrival_day is not null")
    days = daily.agg(F.min("arrival_day").alias("a"), F.max("arrival_day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("arrival_day"))
    shares = [F.struct(F.lit(c).alias("metric"), (F.col(c) / F.nullif(F.col(whole), F.lit(0))).alias("value"))
              for c, whole in [*((c, "rows") for c in WATCHED_COLUMNS), ("campaign_id", "exposed")]]
    count = F.struct(F.lit("rows").alias("metric"), F.coalesce("rows", F.lit(0)).cast("double").alias("value"))
    metrics = days.join(daily, "arrival_day", "left").select("arrival_day", F.inline(F.array(count, *shares)))
    later = F.explode(F.array(*(F.lit(7 * week) for week in (1, 2, 3, 4))))
    usual = (metrics.select("arrival_day", "metric", "value", later.alias("days"))
             .groupBy(F.date_add("arrival_day", F.col("days")).alias("arrival_day"), "metric")
             .agg(F.count("value").alias("n"), F.median("value").alias("expected")).where("n = 4").drop("n"))
    return metrics.join(usual, ["arrival_day", "metric"], "left").select(
        "arrival_day", "metric", "value", "expected",
        (F.abs(F.col("value") - F.col("expected")) > tolerance * F.col("expected")).alias("alert"))
