"""Warehouse tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing any earlier version, so reloads are repeatable."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_once(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the stored table doesn't have yet; returns the whole table.

    Every value of ``key`` is a partition of its own, and a stored partition
    never changes. A load that is repeated, or that comes after a later one,
    therefore gives the same table. Partitions are first written aside and then
    moved into place, so a load that is cut off can simply run again. ``key``
    should have few values and no nulls.
    """
    spark, schema = df.sparkSession, df.schema
    stored = read_if_stored(spark, path)
    if stored is not None:
        known = stored.select(F.col(key).cast(schema[key].dataType)).distinct()
        df = df.join(known, key, "left_anti")
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def sql_scan(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run Spark SQL over the given tables, registered as temporary views by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
