"""Live totals over the current version of every purchase, kept from changes alone.

The stream's state holds the newest version of each purchase, in groups spread
over the cluster by transaction id. A newer version takes the replaced one out
of the totals and puts itself in; a repeated or older delivery changes nothing.
A batch reads and stores only the groups that its purchases belong to, each in
one call, and leaves new totals of one row per arm and campaign. So a large
first load takes no more calls than there are groups.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlift.sources.tables import read_if_stored

#: Groups of purchases in the state. A stream keeps the number it began with.
GROUPS = 1 << 12

_CHANGE = "ad_exposed boolean, campaign_id string, purchases long, priced long, cents long"
_SUMS = ("purchases", "priced", "cents")


def _newest(_: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest version of each purchase in a group; return what that changes in the totals."""
    old = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
    known = len(old[0]) if old else 0
    versions = pd.concat([*old, *deliveries], ignore_index=True)
    # Of equal versions the first delivered stays.
    newest = versions.sort_values("version", ascending=False, kind="stable").drop_duplicates("transaction_id").sort_index()
    added, dropped = newest[newest.index >= known], versions[:known].drop(newest.index[newest.index < known])
    if len(added):
        stored = io.BytesIO()
        newest.reset_index(drop=True).to_feather(stored, compression="zstd")
        state.update((stored.getvalue(),))
        changes = pd.concat([rows[rows["counted"].astype(bool)].assign(sign=sign) for rows, sign in ((dropped, -1), (added, 1))])
        if len(changes):
            yield pd.DataFrame({"ad_exposed": changes["ad_exposed"].astype(bool), "campaign_id": changes["campaign_id"], "purchases": changes["sign"],
                                "priced": changes["sign"] * changes["priced"], "cents": changes["sign"] * changes["cents"]}) \
                .groupby(["ad_exposed", "campaign_id"], dropna=False, as_index=False).sum()


def purchase_changes(stream: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """What each batch of ``stream`` adds to and takes from the totals per arm and campaign.

    Purchases dated outside ``start`` to ``end``, or without a date, don't count,
    but replace versions that did.
    """
    counted = F.coalesce(F.to_date("transaction_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(False))
    cents = (F.col("total_amount") * 100).cast("long")
    versions = stream.select(F.pmod(F.xxhash64("transaction_id"), F.lit(GROUPS)).alias("_group"), "transaction_id",
                             F.coalesce(F.unix_micros("ingested_at"), F.lit(-1 << 62)).alias("version"),
                             counted.alias("counted"), F.coalesce("ad_exposed", F.lit(False)).alias("ad_exposed"), "campaign_id",
                             cents.isNotNull().cast("long").alias("priced"), F.coalesce(cents, F.lit(0)).alias("cents"))
    return versions.groupBy("_group").applyInPandasWithState(
        _newest, _CHANGE, "purchases binary", "append", GroupStateTimeout.NoTimeout)


@dataclass
class PurchaseTotals:
    """Totals per arm and campaign under ``root``, one stored version per batch."""

    spark: SparkSession
    root: str

    def _stored(self, before: int | None = None) -> DataFrame | None:
        """Totals of the latest batch, or of the latest one before batch ``before``."""
        stored = read_if_stored(self.spark, self.root)
        if stored is None:
            return None
        stored = stored if before is None else stored.where(F.col("batch_id") < before)
        latest = stored.agg(F.max("batch_id")).first()[0]
        return None if latest is None else stored.where(F.col("batch_id") == latest).drop("batch_id")

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes to the totals before it; a repeated batch replaces its own totals only."""
        before = self._stored(batch_id)
        rows = changes if before is None else before.unionByName(changes)
        totals = rows.groupBy("ad_exposed", "campaign_id").agg(*(F.sum(c).alias(c) for c in _SUMS))
        # Coalescing instead would add up all partitions in one task, which holds the memory of each until it ends.
        (totals.repartition(1).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.root))

    def current(self) -> DataFrame:
        """``purchases``, how many of them are ``priced``, and their ``revenue``, per arm and campaign."""
        stored = self._stored()
        if stored is None:
            raise RuntimeError("no purchase batches have been loaded")
        revenue = (F.col("cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)")
        return stored.where("purchases > 0").select("ad_exposed", "campaign_id", "purchases", "priced", revenue.alias("revenue"))
