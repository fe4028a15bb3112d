"""CSV extracts survive a round trip and bind by header name; the daily run
gates its inputs and gives the same reports when run twice."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from adlift import schemas
from adlift.operators.quality import InputGateError
from adlift.plans import jobs
from adlift.sources import csv_io

from fixtures import campaign, product, purchase, shopper, write_raw


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [product("P000000001", name='x, "y"', brand="Acme, Inc."),
            product("P000000002", name="two\nlines", brand=' "quoted" '),
            product("P000000003", name=None, brand="", category=" Toys")]
    df = spark.createDataFrame(rows, schemas.PRODUCTS.schema)
    path = str(tmp_path / "products")
    csv_io.csv_sink(df, path)
    back = csv_io.csv_scan(spark, path, schemas.PRODUCTS)
    result = csv_io.roundtrip_mismatches(df, back).collect()[0]
    assert (result.rows_written, result.rows_read, result.mismatched_rows) == (3, 3, 0)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "shoppers"
    path.mkdir()
    # Columns deliberately out of declared order; values are made up.
    (path / "part-0.csv").write_text(
        "email_opt_in,customer_id,loyalty_tier,age,signup_date,gender,region\n"
        "true,C000000001,Gold,31,2022-05-01,F,\"North, East\"\n")
    row = csv_io.csv_scan(spark, str(path), schemas.SHOPPERS).collect()[0]
    assert (row.customer_id, row.age, row.region, row.email_opt_in, row.signup_date) == \
        ("C000000001", 31, "North, East", True, dt.date(2022, 5, 1))


def test_csv_missing_column_is_an_error(spark, tmp_path):
    path = tmp_path / "campaigns"
    path.mkdir()
    (path / "part-0.csv").write_text("campaign_id,campaign_name\nCAM001,A\n")
    with pytest.raises(ValueError):
        csv_io.csv_scan(spark, str(path), schemas.CAMPAIGNS)


def _small_extracts(spark, folder):
    """Sixty customers and a few hundred purchases over two campaigns (made up for the tests)."""
    shoppers = [shopper(f"C{i:09d}", age=20 + i % 40, tier=["Bronze", "Silver", "Gold"][i % 3]) for i in range(1, 61)]
    products = [product(f"P{i:09d}", category=["Toys", "Beauty"][i % 2], price=D(str(5 + i))) for i in range(1, 11)]
    campaigns = [campaign("CAM001", "Spring", "search", "Toys", 1000, dt.date(2024, 3, 1), dt.date(2024, 5, 31)),
                 campaign("CAM002", "Autumn", "social", "Beauty", 500, dt.date(2024, 9, 1), dt.date(2024, 10, 31))]
    buys = []
    for n in range(1, 401):
        day = dt.datetime(2024, 1 + n % 12, 1 + n % 27, 12, 0)
        exposed = "CAM001" if 3 <= day.month <= 5 and n % 2 == 0 else ("CAM002" if 9 <= day.month <= 10 else None)
        buys.append(purchase(f"T{n:014d}", f"C{1 + n % 60:09d}", 10 + n % 90, exposed,
                             pid=f"P{1 + n % 10:09d}", day=day))
    return write_raw(spark, folder, shoppers, products, campaigns, buys)


MINIMUMS = {"shoppers": 10, "products": 5, "campaigns": 2, "purchases": 100}


def test_daily_run_stops_at_the_gate_and_writes_nothing(spark, tmp_path):
    raw = _small_extracts(spark, tmp_path / "raw")
    out = tmp_path / "out"
    with pytest.raises(InputGateError) as failure:
        jobs.daily_measurement_run(spark, raw, str(out), minimums={**MINIMUMS, "shoppers": 61, "purchases": 401})
    assert {name for name, _minimum, _status in failure.value.failures} == {"shoppers", "purchases"}
    assert not out.exists()


def test_daily_run_twice_gives_the_same_reports(spark, tmp_path):
    raw = _small_extracts(spark, tmp_path / "raw")
    out = str(tmp_path / "out")
    first = sorted(map(tuple, jobs.daily_measurement_run(spark, raw, out, MINIMUMS).collect()))
    reports = {}
    for name in ("attribution_results", "lift_by_channel", "ab_test_results", "feature_importance", "model_results"):
        reports[name] = sorted(map(tuple, spark.read.option("header", "true").option("multiLine", "true")
                                   .csv(os.path.join(out, "reports", name)).collect()))
    second = sorted(map(tuple, jobs.daily_measurement_run(spark, raw, out, MINIMUMS).collect()))
    assert first == second
    assert dict(first)["ab_test_results"] == 2 and dict(first)["feature_importance"] == 11
    for name, rows in reports.items():
        again = sorted(map(tuple, spark.read.option("header", "true").option("multiLine", "true")
                           .csv(os.path.join(out, "reports", name)).collect()))
        assert again == rows, name
