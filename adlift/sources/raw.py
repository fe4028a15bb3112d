"""Raw extract readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_schema(df: DataFrame, spec: schemas.TableSpec, defaults: dict | None = None) -> DataFrame:
    """Bind columns by name and cast them to the declared types.

    Decimals keep the precision they came with: a value too wide for its
    column has to reach the checks that report it and keep it out.

    A declared column the input lacks is filled from ``defaults`` (for the
    purchase feed, a missing ``ad_exposed`` means not exposed) or NULL.
    """
    defaults = {"ad_exposed": False} if defaults is None and spec.name == "purchases" else (defaults or {})
    present = set(df.columns)
    cols = []
    for name, type_name in spec.columns:
        if name in present:
            kind = schemas.spark_type(type_name)
            both_decimal = isinstance(kind, T.DecimalType) and isinstance(df.schema[name].dataType, T.DecimalType)
            cols.append(F.col(name) if both_decimal else F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(schemas.spark_type(type_name)).alias(name))
    return df.select(cols)


@dataclass
class RawTables:
    """The four raw extracts of one daily load."""

    shoppers: DataFrame
    products: DataFrame
    campaigns: DataFrame
    purchases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        tables = {name: conform_schema(read_table(spark, data_dir, name), spec)
                  for name, spec in schemas.RAW_TABLES.items()}
        return cls(**tables)

    def as_dict(self) -> dict[str, DataFrame]:
        return {"shoppers": self.shoppers, "products": self.products,
                "campaigns": self.campaigns, "purchases": self.purchases}
