"""The star schema as one lazy plan over the raw extracts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift import schemas
from adlift.operators import attribution, experiments, standards, warehouse
from adlift.session import shared_dir
from adlift.sources.raw import RawTables


@dataclass
class StarSchema:
    """Five warehouse tables and the rows the build rejected.

    Tables are lazy DataFrames; each is planned once per instance and shared
    by every report computed from the same instance.
    """

    spark: SparkSession
    raw: RawTables
    start: str = "2024-01-01"
    end: str = "2024-12-31"

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                 end: str = "2024-12-31") -> "StarSchema":
        return cls(spark, RawTables.read(spark, data_dir), start, end)

    @cached_property
    def current_purchases(self) -> DataFrame:
        return warehouse.conform_purchases(self.raw.purchases)

    def with_stored_purchases(self) -> "StarSchema":
        """This star with the current purchases stored, so that the fact and its quarantine share one pass over the feed."""
        shared_dir(self.spark)
        star = StarSchema(self.spark, self.raw, self.start, self.end)
        star.current_purchases = self.current_purchases.checkpoint()
        return star

    @cached_property
    def customers(self) -> warehouse.Dimension:
        return warehouse.build_dimension(self.raw.shoppers, schemas.SHOPPERS)

    @cached_property
    def products(self) -> warehouse.Dimension:
        return warehouse.build_dimension(self.raw.products, schemas.PRODUCTS)

    @cached_property
    def campaigns(self) -> warehouse.Dimension:
        return warehouse.build_dimension(self.raw.campaigns, schemas.CAMPAIGNS)

    @property
    def dim_customer(self) -> DataFrame:
        return self.customers.table

    @property
    def dim_product(self) -> DataFrame:
        return self.products.table

    @property
    def dim_campaign(self) -> DataFrame:
        return self.campaigns.table

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.date_dimension(self.spark, self.start, self.end)

    @cached_property
    def fact_build(self) -> warehouse.Fact:
        return warehouse.build_fact(self.current_purchases, self.dim_customer, self.dim_product,
                                    self.dim_campaign, self.start, self.end)

    @property
    def fact(self) -> DataFrame:
        """The fact as stored, with its dense ``transaction_sk``."""
        return self.fact_build.table

    @property
    def facts(self) -> DataFrame:
        """Fact rows for analysis: every column but ``transaction_sk``."""
        return self.fact_build.rows

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame]:
        """Current purchases inside the date range, and those outside."""
        return warehouse.dated_purchases(self.current_purchases, self.start, self.end)

    @property
    def dated_purchases(self) -> DataFrame:
        """Current purchases inside the date range, with their natural ids and ``date_sk``."""
        return self._split[0]

    @property
    def quarantined_purchases(self) -> DataFrame:
        return self._split[1]

    def facts_with(self, *keys: str) -> DataFrame:
        """Fact rows with only the surrogate keys named (and no ``transaction_sk``).
        Dimensions that no key needs are not built."""
        dims = {"customer_sk": "dim_customer", "product_sk": "dim_product", "campaign_sk": "dim_campaign"}
        return warehouse.resolve_keys(self._split[0], {k: getattr(self, dims[k]) for k in keys})

    def customer_frequency(self) -> DataFrame:
        """Purchases per (customer, arm), counted before the customer's key is looked up."""
        return self.keyed_customers(experiments.customer_frequency(self.dated_purchases, "customer_id"))

    def keyed_customers(self, counts: DataFrame) -> DataFrame:
        """Counts per customer id and arm, with the customer's key; unknown customers are left out."""
        keyed = warehouse.look_up_key(counts, self.dim_customer, "customer_id", "customer_sk")
        return keyed.filter(F.col("customer_sk").isNotNull()).select("customer_sk", "ad_exposed", "txn_count")

    def exposed_pairs(self) -> DataFrame:
        """Exposed purchases per (customer, campaign), summed before the keys are looked up."""
        pairs = attribution.exposed_pairs(self._split[0], "customer_id", "campaign_id")
        pairs = warehouse.look_up_key(pairs, self.dim_customer, "customer_id", "customer_sk")
        return warehouse.look_up_key(pairs, self.dim_campaign, "campaign_id", "campaign_sk")

    def reached_pairs(self) -> DataFrame:
        """Each known customer and campaign that reached them, once, by natural id."""
        pairs = attribution.exposed_pairs(self.dated_purchases, "customer_id", "campaign_id").select("customer_id", "campaign_id")
        return pairs.join(self.customers.rows.select("customer_id"), "customer_id", "left_semi").join(
            self.campaigns.rows.select("campaign_id"), "campaign_id", "left_semi")

    @cached_property
    def fact_with_campaign(self) -> DataFrame:
        return warehouse.fact_with_campaign(self.facts_with("customer_sk", "campaign_sk"), self.dim_campaign)

    def categorised_purchases(self) -> DataFrame:
        """Purchases inside the date range with their ``day`` and their product's ``category``.

        The category has its standard spelling and is NULL for unknown products.
        """
        categories = self.products.rows.select(
            "product_id", standards.standard_spelling("category", schemas.CATEGORIES).alias("category"))
        return self.dated_purchases.join(categories, "product_id", "left").withColumn("day", F.to_date("transaction_date"))

    def contents(self) -> dict[str, DataFrame]:
        """One row per row of each table, without keys: enough to count them."""
        return {"dim_customer": self.customers.rows, "dim_product": self.products.rows, "dim_campaign": self.campaigns.rows,
                "dim_date": self.dim_date, "fact_transactions": self.dated_purchases}

    def tables(self, numbered: bool = True) -> dict[str, DataFrame]:
        """The five tables; without ``numbered`` the fact has no ``transaction_sk``."""
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                "dim_campaign": self.dim_campaign, "dim_date": self.dim_date,
                "fact_transactions": self.fact if numbered else self.facts_with("customer_sk", "product_sk", "campaign_sk")}

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every rejected raw row: source table, reason, natural key and the
        raw row as JSON (the sources have different columns)."""
        parts = [
            (schemas.SHOPPERS, self.customers.quarantine),
            (schemas.PRODUCTS, self.products.quarantine),
            (schemas.CAMPAIGNS, self.campaigns.quarantine),
            (schemas.PURCHASES, self._split[1]),
        ]
        frames = [
            q.select(F.lit(spec.name).alias("source_table"), F.col("reason"),
                     F.col(spec.key).alias("natural_key"),
                     F.to_json(F.struct(*spec.column_names)).alias("record"))
            for spec, q in parts
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


@dataclass
class StoredStar:
    """A star schema written by the load job, read back from its folder."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_transactions")

    @property
    def facts(self) -> DataFrame:
        return self.fact

    def facts_with(self, *keys: str) -> DataFrame:
        return self.fact

    def customer_frequency(self) -> DataFrame:
        return experiments.customer_frequency(self.fact)

    def exposed_pairs(self) -> DataFrame:
        return attribution.exposed_pairs(self.fact)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ("dim_customer", "dim_product", "dim_campaign", "dim_date",
                                                    "fact_transactions")}

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_campaign(self) -> DataFrame:
        return self.table("dim_campaign")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def quarantine(self) -> DataFrame:
        return self.table("quarantine")

    @property
    def fact_with_campaign(self) -> DataFrame:
        return warehouse.fact_with_campaign(self.fact, self.dim_campaign)
