"""The purchase feed as a stream: an upserted fact table and live summaries.

Each micro-batch is reduced to its latest version per transaction and
appended, resolved against the dimensions, to an append-only version log
partitioned by batch id. The current fact is a view over that log: the
version with the largest ``ingested_at`` per transaction wins, so repeated
deliveries change nothing, corrections replace older versions, an older
version arriving late never overwrites a newer one, and late rows are never
dropped. Progress lives in the streaming checkpoint; a batch replayed after
a failure overwrites only its own log partition, so a restart neither loses
nor double-counts rows. Besides its own rows, a batch reads the ids that have
a key already. The live summaries don't: see ``totals``.

Surrogate keys are assigned when a transaction is first seen: a batch numbers
its new ids densely after the largest key of the batches before it, so keys
are unique, non-NULL and never change once given, whatever a batch's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlift import schemas
from adlift.functions.dates import date_key
from adlift.functions.ranking import dense_sequence
from adlift.operators import attribution, experiments
from adlift.sources.tables import read_if_stored
from adlift.streaming.totals import PurchaseTotals, purchase_changes


def purchase_stream(spark: SparkSession, path: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase feed read as a stream of Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.PURCHASES.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stored_purchase_stream(spark: SparkSession, data_dir: str, name: str = "purchases.parquet") -> DataFrame:
    """Stream the feed stored under ``data_dir``, be it one file or a folder of them."""
    files = spark.read.parquet(f"{data_dir}/{name}").inputFiles()
    if any(file.endswith(f"/{name}") for file in files):
        return purchase_stream(spark, data_dir, glob=name)
    return purchase_stream(spark, f"{data_dir}/{name}")


def _read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    df = read_if_stored(spark, path)
    return df if df is None or before is None else df.filter(F.col("batch_id") < before)


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


@dataclass
class PurchaseVersionLog:
    """Version log of the purchase fact under ``root``, fed by micro-batches."""

    spark: SparkSession
    root: str
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_campaign: DataFrame
    start: str = "2024-01-01"
    end: str = "2024-12-31"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def keys_path(self) -> str:
        return f"{self.root}/keys"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the log (idempotent per ``batch_id``)."""
        latest = Window.partitionBy("transaction_id").orderBy(F.col("ingested_at").desc())
        rows = (batch.withColumn("_v", F.row_number().over(latest)).filter(F.col("_v") == 1).drop("_v")
                .withColumn("ad_exposed", F.coalesce(F.col("ad_exposed"), F.lit(False))))
        rows = rows.persist()
        try:
            day = F.to_date("transaction_date")
            in_range = F.coalesce(day.between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date")),
                                  F.lit(False))
            seen = _read_batches(self.spark, self.keys_path, before=batch_id)
            ids = rows.select("transaction_id")
            last_key = 0
            if seen is not None:
                last_key = seen.agg(F.max("transaction_sk")).first()[0] or 0
                ids = ids.join(seen.select("transaction_id"), "transaction_id", "left_anti")
            fresh = dense_sequence(ids, ["transaction_id"], "_rank").select(
                "transaction_id",
                (F.lit(last_key) + F.col("_rank")).cast("long").alias("transaction_sk"),
                F.lit(batch_id).alias("batch_id"))
            _write_batch(fresh, self.keys_path)

            resolved = rows.withColumn("_in_range", in_range).withColumn("date_sk", date_key(day))
            for dim, natural, surrogate in ((self.dim_customer, "customer_id", "customer_sk"),
                                            (self.dim_product, "product_id", "product_sk"),
                                            (self.dim_campaign, "campaign_id", "campaign_sk")):
                resolved = resolved.join(dim.select(natural, surrogate), natural, "left")
            versions = resolved.select(
                "transaction_id", "ingested_at", "_in_range", "customer_sk", "product_sk", "campaign_sk",
                "date_sk", "quantity", "unit_price", "discount_pct", "total_amount", "channel", "ad_exposed",
                F.lit(batch_id).alias("batch_id"))
            _write_batch(versions, self.versions_path)
            outside = rows.filter(~in_range).select(*schemas.PURCHASES.column_names,
                                                    F.lit("date_out_of_range").alias("reason"),
                                                    F.lit(batch_id).alias("batch_id"))
            _write_batch(outside, self.quarantine_path)
        finally:
            rows.unpersist()

    def current_versions(self) -> DataFrame:
        """The newest stored version of every transaction."""
        versions = _read_batches(self.spark, self.versions_path)
        if versions is None:
            raise RuntimeError("no purchase batches have been loaded")
        latest = Window.partitionBy("transaction_id").orderBy(F.col("ingested_at").desc(), F.col("batch_id").desc())
        return versions.withColumn("_v", F.row_number().over(latest)).filter(F.col("_v") == 1).drop("_v")

    def fact(self) -> DataFrame:
        """The fact table: current versions dated inside the date range, with their keys."""
        keys = _read_batches(self.spark, self.keys_path).select("transaction_id", "transaction_sk")
        current = self.current_versions().filter(F.col("_in_range"))
        return current.join(keys, "transaction_id", "left").select(schemas.FACT_COLUMNS)

    def compacted(self, root: str) -> "PurchaseVersionLog":
        """A copy of this log under ``root`` holding only current versions.

        Reading the fact view costs a pass over every stored version; a
        compacted copy keeps one version per transaction (tagged with the
        last batch id seen, so later batches keep their order) and all keys
        unchanged. Point the stream's handler at the copy when restarting;
        the old folder is left in place for its owner to remove.
        """
        current = self.current_versions()
        last = current.agg(F.max("batch_id").alias("b")).collect()[0].b
        current.withColumn("batch_id", F.lit(last)).write.mode("overwrite").partitionBy("batch_id") \
            .parquet(f"{root}/versions")
        _read_batches(self.spark, self.keys_path).write.mode("overwrite").partitionBy("batch_id") \
            .parquet(f"{root}/keys")
        outside = _read_batches(self.spark, self.quarantine_path)
        if outside is not None:
            outside.write.mode("overwrite").partitionBy("batch_id").parquet(f"{root}/quarantine")
        return PurchaseVersionLog(self.spark, root, self.dim_customer, self.dim_product, self.dim_campaign,
                                  self.start, self.end)

    def quarantine(self) -> DataFrame:
        """Current versions dated outside the date range."""
        return self.current_versions().filter(~F.col("_in_range")).select(
            "transaction_id", "ingested_at", F.lit("date_out_of_range").alias("reason"))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def purchase_stream_load(stream: DataFrame, log: PurchaseVersionLog, checkpoint: str) -> DataFrame:
    """Upsert the stream into the fact (newest ``ingested_at`` wins) and return the fact."""
    run_available(stream, log.apply_batch, checkpoint)
    return log.fact()


def streaming_exposure_summary(stream: DataFrame, totals: PurchaseTotals, checkpoint: str) -> DataFrame:
    """Exposed-versus-organic summary of the current purchases, kept current by the stream's changes."""
    run_available(purchase_changes(stream), totals.apply_batch, checkpoint)
    arms = totals.current().groupBy("ad_exposed").agg(
        F.sum("purchases").alias("txn_count"), F.sum("revenue").alias("_sum"), F.sum("priced").alias("_n"))
    return experiments.summary_from_sums(arms.withColumn("_sum", F.when(F.col("_n") > 0, F.col("_sum"))))


def streaming_last_touch_revenue(stream: DataFrame, totals: PurchaseTotals, dim_campaign: DataFrame,
                                 checkpoint: str) -> DataFrame:
    """Last-touch revenue and ROAS per campaign over the current purchases, kept current by the stream's changes."""
    run_available(purchase_changes(stream), totals.apply_batch, checkpoint)
    credited = totals.current().where("ad_exposed").join(dim_campaign.select("campaign_id", "campaign_sk"), "campaign_id")
    report = attribution.last_touch_report(credited.select(
        "campaign_sk", F.col("purchases").alias("attributed_transactions"), F.col("revenue").alias("_revenue")), dim_campaign)
    return report.select("campaign_id", "attributed_transactions", "attributed_revenue", "avg_order_value", "roas")


@dataclass
class LatenessLog:
    """Per-batch delivery timeliness of (purchase day, transaction) pairs."""

    spark: SparkSession
    root: str
    allowed_days: int = 7

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store whether each (day, transaction) pair of the batch had an on-time delivery."""
        day = F.to_date("transaction_date")
        deadline = (F.unix_date(day).cast("long") + F.lit(self.allowed_days + 1)) * F.lit(86_400_000_000)
        on_time = F.unix_micros("ingested_at") < deadline
        pairs = (batch.select(day.alias("purchase_day"), "transaction_id", on_time.alias("_on_time"))
                 .groupBy("purchase_day", "transaction_id").agg(F.max("_on_time").alias("on_time"))
                 .withColumn("batch_id", F.lit(batch_id)))
        _write_batch(pairs, self.root)

    def daily_counts(self) -> DataFrame:
        """Per purchase day: ids with any on-time delivery, and ids only delivered late."""
        pairs = _read_batches(self.spark, self.root)
        merged = pairs.groupBy("purchase_day", "transaction_id").agg(F.max("on_time").alias("_on_time"))
        return merged.groupBy("purchase_day").agg(
            F.count_if(F.col("_on_time")).alias("on_time"),
            F.count_if(~F.col("_on_time")).alias("late_only"))


def daily_purchases_with_lateness(stream: DataFrame, log: LatenessLog, checkpoint: str) -> DataFrame:
    """Purchases per day: ids with an on-time delivery and ids that only arrived late."""
    run_available(stream, log.apply_batch, checkpoint)
    return log.daily_counts()

