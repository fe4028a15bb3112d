"""Relational database export and import over JDBC.

The star schema can be loaded into an external warehouse in batches and
analysis inputs read back with a pushed-down query. Writes use Spark's JDBC
writer with ``batchsize`` rows per insert batch; each task writes its own
partition, so the load is parallel across executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, batch: int = 10000, mode: str = "append",
               properties: dict | None = None, num_partitions: int | None = None) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch`` rows."""
    out = df.repartition(num_partitions) if num_partitions else df
    options = {"url": url, "dbtable": table, "batchsize": str(batch)}
    options.update(properties or {})
    out.write.format("jdbc").options(**options).mode(mode).save()


def jdbc_read(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` in the database and return its result.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    else:
        reader = reader.option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
