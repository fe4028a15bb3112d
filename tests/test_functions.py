"""Scalar helpers: rounding, distribution tails, calendar parts, labels, dense keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlift.functions.dates import utc_date
from adlift.functions.formatting import fixed2_label, money_label, short_name
from adlift.functions.ranking import dense_sequence
from adlift.functions.rounding import round_even
from adlift.functions.stats import chi_square_upper_p, student_t_two_sided_p
from adlift.operators.warehouse import date_dimension


def test_round_even_matches_array_rounding(spark):
    values = [0.125, 2.675, 1.005, 2.665, 8.345]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_even("x", 2).alias("y")).collect()]
    assert got == [0.12, 2.68, 1.0, 2.66, 8.35]


def test_student_t_tail(spark):
    row = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")).collect()[0]
    assert row.p == pytest.approx(0.07338803, abs=1e-8)


def test_t_tail_is_symmetric(spark):
    row = spark.range(1).select(student_t_two_sided_p(F.lit(-2.0), F.lit(10.0)).alias("p")).collect()[0]
    assert row.p == pytest.approx(0.07338803, abs=1e-8)


def test_chi_square_tail(spark):
    row = spark.range(1).select(chi_square_upper_p(F.lit(5.4), F.lit(1)).alias("p"),
                                chi_square_upper_p(F.lit(0.0), F.lit(0)).alias("p0")).collect()[0]
    assert row.p == pytest.approx(0.02013675, abs=1e-8)
    assert row.p0 == 1.0


def test_date_dimension_2024(spark):
    dim = date_dimension(spark, "2024-01-01", "2024-12-31")
    assert dim.count() == 366
    row = dim.filter(F.col("full_date") == dt.date(2024, 12, 30)).collect()[0]
    assert (row.date_sk, row.year, row.week, row.day_of_week, row.month_name, row.day_name, row.is_weekend) == \
        (20241230, 2024, 1, 0, "December", "Monday", False)
    sat = dim.filter(F.col("full_date") == dt.date(2024, 6, 1)).collect()[0]
    assert sat.day_of_week == 5 and sat.is_weekend and sat.quarter == 2


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts").alias("d")).collect()[0].d == dt.date(2024, 1, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts").alias("d")).collect()[0].d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_labels(spark):
    df = spark.createDataFrame([("A" * 40, 1234567.885, 0.125), (None, 2.675, None), ("Bé", 0.5, 12345.678)],
                               "n string, r double, s double")
    rows = df.select(short_name("n").alias("n"), money_label("r").alias("r"), fixed2_label("s").alias("s")).collect()
    # 1234567.885 is stored just above the tie and 2.675 just below it; 0.125 is an exact tie.
    assert rows[0].n == "A" * 34 and rows[0].r == "$1,234,567.89" and rows[0].s == "0.12"
    assert rows[1].n is None and rows[1].r == "$2.67" and rows[1].s is None
    assert rows[2].n == "Bé" and rows[2].r == "$0.50" and rows[2].s == "12345.68"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_sequence_is_dense_and_ordered(spark, partitions):
    ids = [f"K{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in ids], "k string").repartition(partitions)
    rows = dense_sequence(df, ["k"], "sk", num_partitions=5).collect()
    got = sorted((r.k, r.sk) for r in rows)
    assert got == [(k, i + 1) for i, k in enumerate(sorted(ids))]


def test_dense_sequence_with_coalesced_ranges(spark):
    """Many small range partitions, coalesced by adaptive execution, still number densely."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        ids = [f"K{(i * 7919) % 5000:05d}" for i in range(5000)]
        df = spark.createDataFrame([(k,) for k in ids], "k string").repartition(7)
        got = sorted((r.k, r.sk) for r in dense_sequence(df, ["k"], "sk").collect())
        assert got == [(k, i + 1) for i, k in enumerate(sorted(ids))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_sizing_conf_scales_with_input():
    from adlift.session import sizing_conf

    small = sizing_conf(10 << 20)
    large = sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 4096
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 512 << 20
