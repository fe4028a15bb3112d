"""Star-schema build: conformed purchases, dimensions, the date dimension,
the purchase fact, pricing checks and exposure tagging."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift import schemas
from adlift.functions.dates import calendar_parts, date_key
from adlift.functions.ranking import dense_sequence


def conform_purchases(purchases: DataFrame) -> DataFrame:
    """One current version of every transaction.

    The row with the largest ``ingested_at`` wins; rows equal in
    ``transaction_id`` and ``ingested_at`` are identical, so repeated
    deliveries collapse and later corrections replace earlier versions. The
    top-1-per-key filter is planned as a map-side group limit, so copies of a
    hot transaction collapse before the shuffle. Rows are sorted by a hash of
    their id first, because ids often differ only in their last characters and
    are slow to compare. A NULL ``ad_exposed`` takes the warehouse default,
    false; nothing else is changed or dropped.
    """
    latest = Window.partitionBy(F.xxhash64("transaction_id"), "transaction_id").orderBy(F.col("ingested_at").desc())
    current = (purchases.withColumn("_version", F.row_number().over(latest))
               .filter(F.col("_version") == 1).drop("_version"))
    return current.withColumn("ad_exposed", F.coalesce(F.col("ad_exposed"), F.lit(False))) \
                  .select(schemas.PURCHASES.typed_columns())


def surrogate_keys(df: DataFrame, natural_key: str, sk_name: str) -> DataFrame:
    """Dense keys 1..n in ascending order of a unique natural key."""
    return dense_sequence(df, [natural_key], sk_name)


def transaction_keys(purchases: DataFrame) -> DataFrame:
    """Dense 1..n surrogate key per distinct transaction_id, in id order."""
    ids = purchases.select("transaction_id").distinct()
    return surrogate_keys(ids, "transaction_id", "transaction_sk").select("transaction_id", "transaction_sk")


def _decimal_breach(col: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL value does not fit decimal(precision, scale) exactly."""
    fitted = col.try_cast(T.DecimalType(precision, scale))
    return col.isNotNull() & (fitted.isNull() | (fitted != col))


def rejection_reason(spec: schemas.TableSpec) -> Column:
    """Why a raw row cannot enter its dimension: a NULL key, or the first
    column (in table order) over its length limit or decimal precision."""
    reason = F.when(F.col(spec.key).isNull(), F.lit("null_key"))
    for name in spec.checked_columns():
        if name in spec.max_length:
            breach = F.length(F.col(name)) > spec.max_length[name]
        else:
            precision, scale = spec.decimals[name]
            breach = _decimal_breach(F.col(name), precision, scale)
        reason = reason.when(breach, F.lit(f"too_long:{name}"))
    return reason


@dataclass
class Dimension:
    """The rows of a dimension and the raw rows it rejected.

    Numbering sorts and stores all rows, so it waits until ``table`` is asked
    for; whoever needs only attributes or counts reads ``rows``.
    """

    rows: DataFrame
    quarantine: DataFrame
    spec: schemas.TableSpec

    @cached_property
    def table(self) -> DataFrame:
        """The rows with their surrogate key."""
        keyed = surrogate_keys(self.rows, self.spec.key, self.spec.surrogate)
        return keyed.select(self.spec.surrogate, *self.spec.column_names)


def build_dimension(raw: DataFrame, spec: schemas.TableSpec) -> Dimension:
    """Dimension with dense surrogate keys from one raw extract.

    Rows with a NULL key or an over-long or over-precise value are rejected.
    Exact repeats count once; a key whose remaining rows still differ is
    rejected with all its rows as ``conflicting_duplicate``. Values stay raw.
    Keys are numbered 1..n in ascending character-code order of the natural
    key. One aggregation finds both the kept rows and the conflicting keys:
    per key, the smallest and largest whole row agree exactly when the key
    has one version; the partial aggregation collapses repeated copies before
    the shuffle.
    """
    cols = spec.column_names
    tagged = raw.select(*cols).withColumn("reason", rejection_reason(spec))
    candidates = tagged.filter(F.col("reason").isNull()).select(spec.typed_columns())
    row = F.struct(*[F.col(c) for c in cols])
    versions = candidates.groupBy(spec.key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    single = versions.filter(F.col("_lo").eqNullSafe(F.col("_hi")))
    kept = single.select("_lo.*")
    conflicting = versions.filter(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(spec.key)
    conflicts = (candidates.join(conflicting, spec.key, "left_semi")
                 .withColumn("reason", F.lit("conflicting_duplicate")))
    quarantine = tagged.filter(F.col("reason").isNotNull()).unionByName(conflicts)
    return Dimension(kept, quarantine, spec)


def date_dimension(spark: SparkSession, start: str | dt.date = "2024-01-01",
                   end: str | dt.date = "2024-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("day"))
    parts = calendar_parts("day")
    return days.select([parts[c].alias(c) for c in schemas.DATE_COLUMNS])


def look_up_key(fact: DataFrame, dim: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """Left equi-join on the exact natural key, adding the surrogate key.

    The join is left to the planner: a small dimension is broadcast on its
    measured size, a large one is sort-merge joined, and adaptive execution
    splits the fact partitions of hot keys (a shared store card, a best
    seller) across several tasks.
    """
    return fact.join(dim.select(natural_key, surrogate), natural_key, "left")


@dataclass
class Fact:
    """The purchase fact and the current purchases rejected by date.

    ``rows`` is the fact without ``transaction_sk``. The dense transaction
    key needs a range shuffle of the whole fact, so analyses that only
    aggregate read ``rows`` and leave that shuffle to the load that writes
    the table.
    """

    table: DataFrame
    rows: DataFrame
    quarantine: DataFrame


def dated_purchases(current: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> tuple[DataFrame, DataFrame]:
    """Split current purchases into those dated inside ``start``..``end``
    (with their ``date_sk``) and those outside, tagged ``date_out_of_range``."""
    day = F.to_date("transaction_date")
    in_range = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    dated = current.withColumn("_in_range", F.coalesce(in_range, F.lit(False)))
    rejected = (dated.filter(~F.col("_in_range")).drop("_in_range")
                .withColumn("reason", F.lit("date_out_of_range")))
    kept = dated.filter(F.col("_in_range")).drop("_in_range").withColumn("date_sk", date_key(day))
    return kept, rejected


def resolve_keys(kept: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap natural ids for surrogate keys, for the dimensions given.

    ``dims`` maps ``customer_sk``, ``product_sk`` or ``campaign_sk`` to its
    dimension. Only the requested lookups are joined, so an analysis that
    needs one key does not shuffle the fact against the other dimensions.
    """
    natural = {"customer_sk": "customer_id", "product_sk": "product_id", "campaign_sk": "campaign_id"}
    out = kept
    for surrogate in ("customer_sk", "product_sk", "campaign_sk"):
        if surrogate in dims:
            out = look_up_key(out, dims[surrogate], natural[surrogate], surrogate)
    present = [c for c in schemas.FACT_COLUMNS if c in out.columns]
    return out.select(present)


def build_fact(current: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
               dim_campaign: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> Fact:
    """The purchase fact from conformed purchases and the dimensions.

    A purchase dated outside ``start``..``end`` (the date dimension, which
    has every day of the range) is quarantined as ``date_out_of_range``.
    Natural ids match exactly; an unknown, NULL or rejected id gives a NULL
    surrogate key. ``campaign_sk`` is resolved even when ``ad_exposed`` is
    false. ``transaction_sk`` numbers the kept transactions 1..n by id.
    """
    kept, rejected = dated_purchases(current, start, end)
    keyed = resolve_keys(kept, {"customer_sk": dim_customer, "product_sk": dim_product,
                                "campaign_sk": dim_campaign})
    table = surrogate_keys(keyed, "transaction_id", "transaction_sk").select(schemas.FACT_COLUMNS)
    return Fact(table=table, rows=keyed, quarantine=rejected)


def line_pricing(current: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Recompute unit price and order value from the catalogue and flag mismatches.

    ``expected_unit_price = round(base_price * (1 - discount_pct), 2)`` and
    ``expected_total = round(expected_unit_price * quantity, 2)``, both in
    exact decimal arithmetic rounded half up.
    """
    priced = (current.join(dim_product.select("product_id", "base_price"), "product_id", "inner")
              .filter(F.col("base_price").isNotNull() & F.col("quantity").isNotNull()))
    unit = F.round(F.col("base_price") * (F.lit(1) - F.col("discount_pct")), 2).cast("decimal(10,2)")
    priced = priced.withColumn("expected_unit_price", unit)
    total = F.round(F.col("expected_unit_price") * F.col("quantity"), 2).cast("decimal(12,2)")
    priced = priced.withColumn("expected_total", total)
    return priced.select(
        "transaction_id", "product_id", "base_price", "discount_pct", "quantity",
        "expected_unit_price", "expected_total", "unit_price", "total_amount",
        (F.col("unit_price") == F.col("expected_unit_price")).alias("price_ok"),
        F.coalesce(F.col("total_amount") == F.col("expected_total"), F.lit(False)).alias("total_ok"),
    )


def campaign_days(dim_campaign: DataFrame) -> DataFrame:
    """One row per (day, campaign) for every day a campaign runs."""
    running = dim_campaign.filter(F.col("end_date") >= F.col("start_date"))
    return running.select("campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def exposure_tagging(current: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Tag each purchase with the first campaign, in id order, running on its day.

    A campaign runs from ``start_date`` to ``end_date`` inclusive, and every
    running campaign is eligible. Rather than a range join per purchase, the
    campaigns are expanded to days and reduced to the winning campaign per
    day; that table has at most one row per calendar day, so broadcasting it
    is bounded by the length of the calendar, not by the data.
    """
    winners = campaign_days(dim_campaign).groupBy("day").agg(F.min("campaign_id").alias("tagged_campaign_id"))
    tagged = current.select("transaction_id", "transaction_date") \
        .withColumn("day", F.to_date("transaction_date")) \
        .join(F.broadcast(winners), "day", "left")
    return tagged.select("transaction_id", "transaction_date", "tagged_campaign_id",
                         F.col("tagged_campaign_id").isNotNull().alias("tagged_exposed"))


def fact_with_campaign(fact: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Fact rows with their campaign's attributes; ``channel`` is the ad channel.

    The fact's own sales channel is not carried. Every fact row is kept.
    """
    campaigns = dim_campaign.select("campaign_sk", *schemas.CAMPAIGN_ATTRIBUTES)
    return (fact.select("transaction_id", "customer_sk", "total_amount", "ad_exposed", "date_sk", "campaign_sk")
            .join(campaigns, "campaign_sk", "left")
            .select("transaction_id", "customer_sk", "total_amount", "ad_exposed", "date_sk",
                    *schemas.CAMPAIGN_ATTRIBUTES))


def model_star_join(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """Purchases joined to their customer, day and product for modelling.

    Inner joins: rows whose customer, day or product key is NULL or unknown
    drop out. Purchases that still have their natural ids instead of surrogate
    keys are joined on those. ``category`` becomes ``product_category``; no campaign column
    is carried, since campaign attributes would leak the exposure label.
    """
    customer = "customer_sk" if "customer_sk" in fact.columns else "customer_id"
    product = "product_sk" if "product_sk" in fact.columns else "product_id"
    f = fact.select("transaction_id", customer, product, "date_sk", "ad_exposed",
                    "discount_pct", "quantity", "total_amount")
    c = dim_customer.select(customer, "age", "loyalty_tier", "email_opt_in")
    d = dim_date.select("date_sk", "day_of_week", "quarter", "is_weekend", "month")
    p = dim_product.select(product, F.col("category").alias("product_category"), "base_price")
    joined = f.join(c, customer, "inner").join(F.broadcast(d), "date_sk", "inner").join(p, product, "inner")
    return joined.select(
        "transaction_id", "ad_exposed", "discount_pct", "quantity", "total_amount", "age",
        "loyalty_tier", "email_opt_in", "day_of_week", "quarter", "is_weekend", "month",
        "product_category", "base_price")
