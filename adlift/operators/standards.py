"""Standard spelling of coded values and purchase ids in the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift import schemas

WHITE_SPACE = " \t\n\x0b\f\r"
#: Purchase columns that name a row of another extract.
FOREIGN_IDS = {"customer_id": "shoppers", "product_id": "products", "campaign_id": "campaigns"}


def _plain(value: Column) -> Column:
    return F.lower(F.btrim(value, F.lit(WHITE_SPACE)))


def standard_spelling(column: str, standards: tuple[str, ...]) -> Column:
    """The standard value that a value means, or the value itself if there is none.

    Case and surrounding white space don't matter, space, hyphen and underscore
    are the same, and 'and' is '&'.
    """
    def comparable(value: Column) -> Column:
        return F.replace(F.translate(_plain(value), "-_", "  "), F.lit("and"), F.lit("&"))

    out = F.when(F.col(column).isNull(), F.lit(None).cast("string"))
    for standard in standards:
        out = out.when(comparable(F.col(column)) == comparable(F.lit(standard)), F.lit(standard))
    return out.otherwise(F.col(column))


def foreign_ids(purchases: DataFrame) -> DataFrame:
    """Rows per id that purchases use: ``column_name``, ``value``, ``rows``, from one pass over the feed."""
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FOREIGN_IDS]))
    return (purchases.select(named.alias("_id")).select("_id.*").where("value is not null")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def extract_ids(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct ids that the extracts have: ``column_name``, ``value``."""
    ids = None
    for column, table in FOREIGN_IDS.items():
        found = raw[table].select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
        ids = found if ids is None else ids.unionByName(found)
    return ids.where("value is not null").distinct()


def unknown_ids(raw: dict[str, DataFrame]) -> DataFrame:
    """Ids on purchases that their extract lacks, and the ``standard`` id they mean.

    That is the extract's id that equals them but for case and surrounding white
    space. It is NULL if there is none, or several.
    """
    known = extract_ids(raw)
    alike = (known.groupBy("column_name", _plain(F.col("value")).alias("_plain"))
             .agg(F.min("value").alias("standard"), F.count(F.lit(1)).alias("_ids")).where("_ids = 1").drop("_ids"))
    unknown = foreign_ids(raw["purchases"]).join(known, ["column_name", "value"], "left_anti")
    return unknown.withColumn("_plain", _plain(F.col("value"))).join(alike, ["column_name", "_plain"], "left").drop("_plain")


def standardise(raw: dict[str, DataFrame], repairs: DataFrame) -> dict[str, DataFrame]:
    """The extracts with standard values and ids; no row is added or lost.

    ``repairs`` holds :func:`unknown_ids`. Read from storage, its size is known
    to the planner, which then needn't shuffle the feed to look up a few ids.
    """
    out = dict(raw)
    for (table, column), standards in schemas.STANDARD_VALUES.items():
        out[table] = out[table].withColumn(column, standard_spelling(column, standards))
    purchases = out["purchases"]
    for column in FOREIGN_IDS:
        mapped = repairs.where((F.col("column_name") == column) & F.col("standard").isNotNull()).select(
            F.col("value").alias(column), F.col("standard").alias("_standard"))
        purchases = purchases.join(mapped, column, "left").withColumn(column, F.coalesce("_standard", column)).drop("_standard")
    return out | {"purchases": purchases.select(raw["purchases"].columns)}


def standardisation_report(raw: dict[str, DataFrame], repairs: DataFrame) -> DataFrame:
    """Per column, the rows that changed and the rows whose value stays unknown."""
    frames = []

    def add(counted: DataFrame, table: str, counts: dict[str, tuple[Column, Column]]) -> None:
        wide = counted.agg(*[F.coalesce(x, F.lit(0)).cast("long").alias(f"{c}_{i}") for c, pair in counts.items() for i, x in enumerate(pair)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"{c}_0").alias("repaired_rows"),
                                  F.col(f"{c}_1").alias("unmatched_rows")) for c in counts])
        frames.append(wide.select(F.inline(rows)))

    for table in raw:
        coded = {c: values for (t, c), values in schemas.STANDARD_VALUES.items() if t == table}
        add(raw[table], table, {c: (F.count_if(standard_spelling(c, values) != F.col(c)),
                                    F.count_if(~standard_spelling(c, values).isin(*values))) for c, values in coded.items()})
    add(repairs, "purchases", {c: tuple(F.sum(F.when((F.col("column_name") == c) & missing, F.col("rows")))
                                        for missing in (F.col("standard").isNotNull(), F.col("standard").isNull())) for c in FOREIGN_IDS})
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
