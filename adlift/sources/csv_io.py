"""Headed CSV extracts and reports.

Fields holding commas, quotes or line breaks are quoted with inner quotes
doubled; NULL is an empty field; dates are yyyy-MM-dd and timestamps
yyyy-MM-dd HH:mm:ss with a fraction only when present. Reading binds
columns by header name, never by position, and casts them to the declared
types, so a file whose header order differs still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.schemas import TableSpec, spark_type

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Groups of rows that are summed up to compare two tables.
CHECKED_GROUPS = 1024


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as its canonical text (a timestamp's fraction only when non-zero).

    Instants are written in UTC whatever the session's zone, where an hour can
    occur twice.
    """
    def text(field: T.StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            seconds = F.unix_micros(column).cast("decimal(20,0)") / F.lit(1_000_000)
            column = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
        return column.cast("string").alias(field.name)

    return df.select([text(f) for f in df.schema.fields])


def _typed(name: str, dtype: T.DataType | str) -> Column:
    """A text column as its declared type; instants are in UTC."""
    column = F.col(name)
    if dtype == "timestamp" or isinstance(dtype, T.TimestampType):
        column = F.concat(column, F.lit("Z"))
    return column.cast(dtype).alias(name)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV, replacing earlier output at ``path``.

    ``single_file`` is for small reports only: it funnels all rows through
    one task.
    """
    out = _as_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_OPTIONS).option("nullValue", "").csv(path)


def csv_scan(spark: SparkSession, path: str, spec: TableSpec | T.StructType | None = None) -> DataFrame:
    """Read headed CSV; with a spec, bind by header name and cast to the declared types.

    Without a spec, column types are inferred. A declared column missing
    from the header raises an error instead of silently shifting columns.
    """
    reader = spark.read.options(**_OPTIONS)
    if spec is None:
        return reader.option("inferSchema", "true").csv(path)
    text = reader.option("inferSchema", "false").csv(path)
    fields = ([(f.name, f.dataType) for f in spec.fields] if isinstance(spec, T.StructType)
              else [(c, spark_type(t)) for c, t in spec.columns])
    missing = [name for name, _ in fields if name not in text.columns]
    if missing:
        raise ValueError(f"CSV header at {path} lacks columns {missing}")
    return text.select([_typed(name, dtype) for name, dtype in fields])


def _blank_as_null(df: DataFrame) -> DataFrame:
    return df.select([F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])


def _with_group(df: DataFrame) -> DataFrame:
    """``df`` with two digests of each row and the group of rows that the first one puts it in."""
    # A digest passes over NULLs, so it also gets where they are.
    values = [c for name in df.columns for c in (F.col(name), F.isnull(F.col(name)))]
    return df.withColumns({"_first": F.xxhash64(*values), "_second": F.xxhash64(F.lit(1), *values)}) \
             .withColumn("_group", F.pmod("_first", F.lit(CHECKED_GROUPS)))


def _checksums(df: DataFrame) -> dict[int, tuple]:
    """Per group of rows, their number and the sums of both digests' halves."""
    halves = [half for c in ("_first", "_second")
              for half in (F.col(c).bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(c, 32))]
    sums = df.groupBy("_group").agg(F.count(F.lit(1)), *(F.sum(half) for half in halves))
    return {group: tuple(rest) for group, *rest in sums.collect()}


def roundtrip_mismatches(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """Rows that differ between two tables as multisets (empty text equals NULL).

    Returns one row: ``rows_written``, ``rows_read`` and ``mismatched_rows``
    (rows of either side without a partner on the other). Both tables are first
    summed up in groups of rows; only groups whose sums differ are shuffled and
    compared row by row.
    """
    columns = original.columns
    sides = [_with_group(_blank_as_null(df.select(columns))) for df in (original, read_back)]
    written, read = (_checksums(side) for side in sides)
    counts = [F.lit(sum(n for n, *_ in sums.values())).cast("long").alias(name)
              for sums, name in ((written, "rows_written"), (read, "rows_read"))]
    differing = [group for group in written.keys() | read.keys() if written.get(group) != read.get(group)]
    if not differing:
        return original.sparkSession.range(1).select(*counts, F.lit(0).cast("long").alias("mismatched_rows"))
    a, b = (side.where(F.col("_group").isin(differing)).select(*columns, F.lit(sign).alias("_sign"))
            for side, sign in zip(sides, (1, -1)))
    unmatched = a.unionByName(b).groupBy(columns).agg(F.abs(F.sum("_sign")).alias("_rows"))
    return unmatched.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("mismatched_rows")).select(*counts, "mismatched_rows")
