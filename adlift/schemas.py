"""Table specifications: raw extract schemas and warehouse rules.

Each raw extract has a natural key, declared column types, maximum string
lengths (in Unicode characters) and decimal precisions. The warehouse rejects
rows that break them; the quality checks report them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a short type name such as ``decimal(10,2)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    """A raw extract: its natural key, typed columns in file order, string
    length limits, decimal precisions and the surrogate key it receives."""

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    max_length: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    surrogate: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in self.columns])

    def typed_columns(self) -> list[Column]:
        """The columns cast to their declared types."""
        return [F.col(c).cast(spark_type(t)).alias(c) for c, t in self.columns]

    def checked_columns(self) -> list[str]:
        """Columns with a length or precision rule, in table order."""
        return [c for c in self.column_names if c in self.max_length or c in self.decimals]


SHOPPERS = TableSpec(
    name="shoppers",
    key="customer_id",
    columns=(
        ("customer_id", "string"),
        ("age", "int"),
        ("gender", "string"),
        ("region", "string"),
        ("loyalty_tier", "string"),
        ("signup_date", "date"),
        ("email_opt_in", "boolean"),
    ),
    max_length={"customer_id": 10, "gender": 10, "region": 100, "loyalty_tier": 20},
    surrogate="customer_sk",
)

PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    columns=(
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("base_price", "decimal(10,2)"),
        ("margin_pct", "decimal(5,2)"),
        ("brand", "string"),
    ),
    max_length={"product_id": 10, "product_name": 255, "category": 50, "brand": 255},
    decimals={"base_price": (10, 2), "margin_pct": (5, 2)},
    surrogate="product_sk",
)

CAMPAIGNS = TableSpec(
    name="campaigns",
    key="campaign_id",
    columns=(
        ("campaign_id", "string"),
        ("campaign_name", "string"),
        ("channel", "string"),
        ("target_category", "string"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("budget_usd", "decimal(12,2)"),
        ("cpm", "decimal(6,2)"),
        ("target_audience", "string"),
    ),
    max_length={"campaign_id": 10, "campaign_name": 255, "channel": 50,
                "target_category": 50, "target_audience": 50},
    decimals={"budget_usd": (12, 2), "cpm": (6, 2)},
    surrogate="campaign_sk",
)

PURCHASES = TableSpec(
    name="purchases",
    key="transaction_id",
    columns=(
        ("transaction_id", "string"),
        ("customer_id", "string"),
        ("product_id", "string"),
        ("transaction_date", "timestamp_ntz"),
        ("quantity", "int"),
        ("unit_price", "decimal(10,2)"),
        ("discount_pct", "decimal(5,2)"),
        ("total_amount", "decimal(12,2)"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("ad_exposed", "boolean"),
        ("ingested_at", "timestamp"),
    ),
    max_length={"transaction_id": 15, "channel": 20},
    decimals={"unit_price": (10, 2), "discount_pct": (5, 2), "total_amount": (12, 2)},
    surrogate="transaction_sk",
)

RAW_TABLES = {spec.name: spec for spec in (SHOPPERS, PRODUCTS, CAMPAIGNS, PURCHASES)}

CATEGORIES = ("Electronics", "Apparel", "Grocery", "Home & Garden", "Toys", "Beauty")

# Coded columns and the standard spelling of their values.
STANDARD_VALUES = {
    ("shoppers", "gender"): ("M", "F", "Other"),
    ("shoppers", "loyalty_tier"): ("Bronze", "Silver", "Gold", "Platinum"),
    ("products", "category"): CATEGORIES,
    ("campaigns", "target_category"): CATEGORIES,
    ("campaigns", "channel"): ("display", "search", "social", "email", "sponsored_product"),
    ("purchases", "channel"): ("online", "in_store", "mobile_app"),
}

# Default minimum row counts an extract must hold before a daily run.
MIN_ROWS = {"shoppers": 1000, "products": 100, "campaigns": 5, "purchases": 10000}

FACT_COLUMNS = [
    "transaction_sk", "transaction_id", "customer_sk", "product_sk", "campaign_sk", "date_sk",
    "quantity", "unit_price", "discount_pct", "total_amount", "channel", "ad_exposed",
]

DATE_COLUMNS = [
    "date_sk", "full_date", "year", "quarter", "month", "month_name", "week",
    "day_of_week", "day_name", "is_weekend",
]

# The five campaign attributes carried onto fact rows for attribution.
CAMPAIGN_ATTRIBUTES = ["campaign_id", "campaign_name", "channel", "target_category", "budget_usd"]

# Model features, in the order the models consume them.
FEATURES = [
    "age", "loyalty_tier_enc", "email_opt_in_int", "day_of_week", "quarter", "is_weekend_int",
    "month", "product_category_enc", "base_price", "discount_pct", "quantity",
]
