"""Counts beyond 64 bits when multiplied, folder feeds and ambiguous hours."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from adlift.operators import experiments
from adlift.plans import reports
from adlift.sources.csv_io import csv_scan, csv_sink, roundtrip_mismatches

from fixtures import campaign, product, purchase, shopper, write_raw


def test_chi_square_with_cells_of_four_billion(spark):
    cells = [(True, True, 4_000_000_000), (True, False, 4_000_000_100), (False, True, 4_000_000_000), (False, False, 4_000_000_000)]
    table = spark.createDataFrame(cells, "ad_exposed boolean, high_freq boolean, pairs long")
    row = experiments.chi_square_test(table).first()
    assert row.n == 16_000_000_100 and 0 <= row.statistic < 1 and 0 < row.p_value <= 1


def test_stream_reads_a_feed_stored_as_a_folder(spark, data_root, tmp_path):
    for name in ("shoppers", "products", "campaigns", "purchases"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    stored = reports.purchase_stream_load(spark, str(tmp_path))
    whole = reports.conform_purchases(spark, str(tmp_path)).where("year(transaction_date) = 2024")
    assert stored.count() == whole.count() == stored.select("transaction_sk").distinct().count()


def test_csv_keeps_instants_in_a_repeated_hour(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = spark.range(8).select(F.timestamp_seconds(F.lit(1730606400) + F.col("id") * 1800).alias("at"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_sink(hours, f"{tmp_path}/hours")
        assert roundtrip_mismatches(hours, csv_scan(spark, f"{tmp_path}/hours", hours.schema)).first().mismatched_rows == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_t_test_tail_at_very_many_degrees_of_freedom(spark):
    from adlift.functions.stats import student_t_two_sided_p

    p = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(5e12))).first()[0]
    assert p == pytest.approx(0.0455003, abs=1e-6)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_tables_are_compared_without_shuffling_their_rows(spark):
    rows = [("a", None, 1), (None, "a", 1), ("b", "", 2), ("b", None, 2), ("c", "d", None)]
    table = spark.createDataFrame(rows, "x string, y string, n int")
    same = roundtrip_mismatches(table, table.orderBy("n").select("n", "y", "x"))
    assert tuple(same.first()) == (5, 5, 0)
    assert "Exchange" not in _plan(same)
    for other, expected in (([("a", None, 1)] * 2 + rows[2:], 2), (rows[:4], 1), (rows + rows[:1], 1), ([], 5),
                            ([(y, x, n) for x, y, n in rows], 6)):
        changed = spark.createDataFrame(other, table.schema)
        assert tuple(roundtrip_mismatches(table, changed).first()) == (5, len(other), expected)


def test_cube_counts_customers_once_without_copying_their_rows(spark, tmp_path):
    """Customers buy in several months, categories and channels; all rows are made up."""
    days = [dt.datetime(2024, m, 5) for m in (1, 2, 3)]
    shoppers = [shopper(f"C{i:09d}", region=("North", None, "South")[i % 3]) for i in range(7)]
    products = [product(f"P{i:09d}", category=("Toys", "Beauty", None)[i]) for i in range(3)]
    campaigns = [campaign("CAM001", "A", "search", "Toys", 10), campaign("CAM002", "B", None, "Toys", 10)]
    purchases = [purchase(f"T{n:014d}", None if n % 11 == 0 else f"C{n * n % 8:09d}", n, (None, "CAM001", "CAM002")[n // 3 % 3],
                          pid=f"P{n // 5 % 4:09d}", day=days[n // 7 % 3]) for n in range(120)]
    folder = write_raw(spark, tmp_path, shoppers, products, campaigns, purchases)
    region = {s[0]: s[3] for s in shoppers}
    category = {p[0]: p[2] for p in products}
    expected = {}
    for _, customer, pid, day, *_, amount, _, campaign_id, exposed, _ in purchases:
        whole = (day.month, region.get(customer), category.get(pid), "search" if campaign_id == "CAM001" else "organic")
        for total in itertools.product((False, True), repeat=4):
            cell = expected.setdefault((*(None if t else v for t, v in zip(total, whole)), *total), [0, 0, set(), 0])
            cell[0] += 1
            cell[1] += exposed
            cell[2] |= {customer} & region.keys()
            cell[3] += amount
    cube = reports.dashboard_sql_cube(spark, folder)
    assert {tuple(r)[:8]: tuple(r)[8:] for r in cube.collect()} == {
        key: (n, exposed, len(customers), revenue) for key, (n, exposed, customers, revenue) in expected.items()}
    copied = [line for line in _plan(cube).splitlines() if "Expand" in line]
    assert copied and not any("customer_sk" in line for line in copied)


def test_modelling_rows_need_no_surrogate_keys(spark, tmp_path):
    """Numbering the dimensions would sort and store them, only to join the purchases twice. All rows are made up."""
    purchases = [purchase(f"T{n:014d}", (None, "C000000001", "C000000002", "C000000009")[n % 4], n, None, pid="P000000001") for n in range(1, 9)]
    folder = write_raw(spark, tmp_path, [shopper("C000000001"), shopper("C000000002")], [product("P000000001")],
                       [campaign("CAM001", "A", "search", "Toys", 10)], purchases)
    joined = reports.model_star_join(spark, folder)
    assert sorted(r.transaction_id[-1] for r in joined.collect()) == ["1", "2", "5", "6"]
    assert "customer_sk" not in _plan(joined)
