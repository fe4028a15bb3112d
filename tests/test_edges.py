"""Edge cases of the warehouse rules, the tests and the reports."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from adlift import schemas
from adlift.operators import experiments as exp
from adlift.operators import modeling as mdl
from adlift.operators import quality as qa
from adlift.operators import warehouse as wh
from adlift.plans import reports
from adlift.plans.star import StarSchema

from fixtures import campaign, product, purchase, shopper, write_raw


def test_chi_square_yates_and_plain(spark):
    cells = spark.createDataFrame([(True, True, 10), (True, False, 20), (False, True, 20), (False, False, 10)],
                                  "ad_exposed boolean, high_freq boolean, pairs long")
    corrected = exp.chi_square_test(cells).collect()[0]
    plain = exp.chi_square_test(cells, yates=False).collect()[0]
    assert corrected.statistic == pytest.approx(5.4) and corrected.p_value == pytest.approx(0.02013675, abs=1e-8)
    assert plain.statistic == pytest.approx(6.6667, abs=1e-4)
    assert (corrected.dof, corrected.n) == (1, 60)


def test_chi_square_one_column(spark):
    freq = spark.createDataFrame([(1, True, 3), (2, False, 3)], "customer_sk long, ad_exposed boolean, txn_count long")
    cells = exp.frequency_contingency(freq, exp.median_frequency(freq))
    row = exp.chi_square_test(cells).collect()[0]
    assert (row.statistic, row.p_value, row.dof) == (0.0, 1.0, 0)


def test_welch_null_for_single_row_arm(spark):
    fact = spark.createDataFrame([(True, D("10.00")), (False, D("5.00")), (False, D("7.00"))],
                                 "ad_exposed boolean, total_amount decimal(12,2)")
    row = exp.welch_t_test(fact).collect()[0]
    assert row.t_statistic is None and row.p_value is None and row.n_exposed == 1


def test_welch_swapping_arms_negates_t(spark):
    rows = [(i % 3 == 0, D(str(10 + (i * 37) % 91))) for i in range(200)]
    fact = spark.createDataFrame(rows, "ad_exposed boolean, total_amount decimal(12,2)")
    a = exp.welch_t_test(fact).collect()[0]
    b = exp.welch_t_test(fact.withColumn("ad_exposed", ~F.col("ad_exposed"))).collect()[0]
    assert a.t_statistic == pytest.approx(-b.t_statistic) and a.p_value == pytest.approx(b.p_value)


def test_median_interpolates(spark):
    freq = spark.createDataFrame([(i, True, c) for i, c in enumerate([1, 2, 3, 4])],
                                 "customer_sk long, ad_exposed boolean, txn_count long")
    assert exp.median_frequency(freq).collect()[0].median_txn_count == 2.5
    empty = freq.limit(0)
    row = exp.median_frequency(empty).collect()[0]
    assert row.pairs == 0 and row.median_txn_count is None


def test_exposure_tagging_window_edges(spark):
    camps = spark.createDataFrame(
        [campaign("CAM002", "B", "search", "Toys", 100, dt.date(2024, 3, 1), dt.date(2024, 3, 10)),
         campaign("CAM001", "A", "search", "Toys", 100, dt.date(2024, 3, 5), dt.date(2024, 3, 20))],
        schemas.CAMPAIGNS.schema)
    dim = wh.build_dimension(camps, schemas.CAMPAIGNS).table
    buys = spark.createDataFrame(
        [purchase("T1", "C1", 1, day=dt.datetime(2024, 3, 1, 0, 0)),
         purchase("T2", "C1", 1, day=dt.datetime(2024, 3, 7, 12, 0)),
         purchase("T3", "C1", 1, day=dt.datetime(2024, 3, 20, 23, 59)),
         purchase("T4", "C1", 1, day=dt.datetime(2024, 3, 21, 0, 0))], schemas.PURCHASES.schema)
    got = {r.transaction_id: r.tagged_campaign_id for r in wh.exposure_tagging(buys, dim).collect()}
    assert got == {"T1": "CAM002", "T2": "CAM001", "T3": "CAM001", "T4": None}


def test_dimension_rejections(spark):
    rows = [shopper("C000000001"), shopper("C000000001"),
            shopper("C000000002", tier="Gold"), shopper("C000000002", tier="gold"),
            shopper("C0000000033"), shopper(None), shopper("C000000004", region="R" * 101),
            shopper("C000000005", age=None)]
    dim = wh.build_dimension(spark.createDataFrame(rows, schemas.SHOPPERS.schema), schemas.SHOPPERS)
    kept = [(r.customer_sk, r.customer_id) for r in dim.table.orderBy("customer_sk").collect()]
    assert kept == [(1, "C000000001"), (2, "C000000005")]
    reasons = sorted((r.customer_id or "", r.reason) for r in dim.quarantine.collect())
    assert reasons == [("", "null_key"), ("C000000002", "conflicting_duplicate"),
                       ("C000000002", "conflicting_duplicate"), ("C0000000033", "too_long:customer_id"),
                       ("C000000004", "too_long:region")]


def test_conform_keeps_latest_version(spark):
    early = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = [purchase("T1", "C1", 10, "CAM001", ingested=early), purchase("T1", "C1", 10, "CAM001", ingested=early),
            purchase("T1", "C1", 12, None, ingested=late), purchase("T2", "C1", 5, exposed=None)]
    raw = spark.createDataFrame(rows, schemas.PURCHASES.schema).withColumn(
        "ad_exposed", F.when(F.col("transaction_id") == "T2", F.lit(None).cast("boolean")).otherwise(F.col("ad_exposed")))
    current = wh.conform_purchases(raw)
    got = {r.transaction_id: (r.total_amount, r.campaign_id, r.ad_exposed) for r in current.collect()}
    assert got == {"T1": (D("12.00"), None, False), "T2": (D("5.00"), None, False)}
    again = {r.transaction_id: tuple(r) for r in wh.conform_purchases(current).collect()}
    assert again == {r.transaction_id: tuple(r) for r in current.collect()}


def test_null_customer_and_null_campaign_name(spark, tmp_path):
    """A NULL buyer stays in last touch but leaves linear; a campaign without a
    name leaves both reports but still counts towards its buyer's campaigns."""
    folder = write_raw(
        spark, tmp_path,
        [shopper("C000000001")], [product("P000000001")],
        [campaign("CAM001", "A", "search", "Toys", 100), campaign("CAM002", None, "social", "Toys", 100),
         campaign("CAM003", "C", "email", "Toys", 0)],
        [purchase("T00000000000001", "C000000001", 10, "CAM001"),
         purchase("T00000000000002", "C000000001", 20, "CAM002"),
         purchase("T00000000000003", None, 30, "CAM001"),
         purchase("T00000000000004", "C000000001", 40, "CAM003")])
    last = {r.campaign_id: r for r in reports.last_touch_attribution(spark, folder).collect()}
    linear = {r.campaign_id: r for r in reports.linear_attribution(spark, folder).collect()}
    assert set(last) == {"CAM001", "CAM003"} and last["CAM001"].attributed_transactions == 2
    assert last["CAM003"].roas is None
    assert linear["CAM001"].attributed_transactions == pytest.approx(0.3)
    assert linear["CAM001"].attributed_revenue == pytest.approx(3.33)


def test_no_organic_rows_gives_null_lift(spark, tmp_path):
    folder = write_raw(spark, tmp_path, [shopper("C000000001")], [product("P000000001")],
                       [campaign("CAM001", "A", "search", "Toys", 100)],
                       [purchase("T00000000000001", "C000000001", 10, "CAM001")])
    rows = reports.lift_by_channel(spark, folder).collect()
    assert [(r.channel, r.lift_vs_organic_pct) for r in rows] == [("search", None)]


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.5), (1, 0.9)], "label int, s double")
    assert mdl.exact_auc(df, "s", "label").collect()[0].auc == pytest.approx(5 / 6)


def test_exact_auc_matches_pairwise_count(spark):
    rows = [(int((i * 31) % 7 < 3), float((i * 17) % 23)) for i in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label int, s double").repartition(4)
    assert mdl.exact_auc(df, "s", "label").collect()[0].auc == pytest.approx(brute)


def test_classification_report_values(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0), (1, 1)], "label int, pred int")
    rows = {r.label: r for r in mdl.classification_report(df, {"m": ("pred", "label")}).collect()}
    assert rows["organic"].precision == pytest.approx(0.5) and rows["organic"].recall == 1.0
    assert rows["organic"].f1 == pytest.approx(2 / 3) and rows["organic"].support == 2
    assert rows["ad_exposed"].precision == 1.0 and rows["ad_exposed"].recall == pytest.approx(1 / 3)
    assert rows["ad_exposed"].f1 == pytest.approx(0.5)
    assert rows["accuracy"].f1 == pytest.approx(0.6) and rows["accuracy"].precision is None
    assert rows["macro avg"].support == 5


def test_label_codes_are_alphabetical(spark):
    df = spark.createDataFrame([("Bronze", "Toys"), ("Silver", "Toys"), ("Gold", None), ("Platinum", "Toys")],
                               "loyalty_tier string, product_category string")
    codes = {(r.column_name, r.value): r.code for r in mdl.label_encoding(df).collect()}
    assert [codes[("loyalty_tier", v)] for v in ("Bronze", "Silver", "Gold", "Platinum")] == [0, 3, 1, 2]
    assert codes[("product_category", "None")] == 0 and codes[("product_category", "Toys")] == 1


def test_input_gate_limits(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "a.parquet"))
    spark.range(4).write.parquet(str(tmp_path / "b.parquet"))
    paths = {"a": str(tmp_path / "a.parquet"), "b": str(tmp_path / "b.parquet"), "c": str(tmp_path / "c.parquet")}
    got = {r.table_name: r.status for r in qa.raw_input_gate(spark, paths, {"a": 5, "b": 5, "c": 1}).collect()}
    assert got == {"a": "ok", "b": "too_few_rows", "c": "missing"}


def test_orphans_and_type_violations(spark, tmp_path):
    folder = write_raw(spark, tmp_path, [shopper("C000000001"), shopper("C0000000022")],
                       [product("P000000001")], [campaign("CAM001", "A", "search", "Toys", 100)],
                       [purchase("T00000000000001", " C000000001", 10, "cam001"),
                        purchase("T00000000000002", None, 10, None),
                        purchase("T00000000000003", "C000000001", 10, "CAM001")])
    orphans = sorted((r.fk_column, r.key_value, r.row_count) for r in reports.orphan_keys(spark, folder).collect())
    assert orphans == [("campaign_id", "cam001", 1), ("customer_id", " C000000001", 1)]
    breaches = [(r.table_name, r.column_name, r.violation_count, r.max_seen)
                for r in reports.type_violations(spark, folder).collect()]
    assert breaches == [("shoppers", "customer_id", 1, 11)]


def test_price_wider_than_its_column(spark, tmp_path):
    folder = str(tmp_path)
    write_raw(spark, folder, [shopper("C000000001")], [product("P000000001")],
              [campaign("CAM001", "Spring", "email", "Toys", D("100.00"))], [purchase("T00000000000001", "C000000001", D("5.00"))])
    wide = ", ".join(f"{name} {'decimal(12,2)' if name == 'base_price' else kind}" for name, kind in schemas.PRODUCTS.columns)
    rows = [product("P000000001"), product("P000000002", price=D("123456789.00"))]
    spark.createDataFrame(rows, wide).write.mode("overwrite").parquet(f"{folder}/products.parquet")
    found = reports.type_violations(spark, folder).collect()
    assert [(r.column_name, r.rule, r.violation_count) for r in found] == [("base_price", "out_of_precision", 1)]
    kept = reports.dim_product_build(spark, folder)
    assert [r.product_id for r in kept.collect()] == ["P000000001"]
    assert kept.schema["base_price"].dataType.simpleString() == "decimal(10,2)"


def test_only_the_dimensions_asked_for_are_built(spark, tmp_path):
    folder = str(tmp_path)
    write_raw(spark, folder, [shopper("C000000001")], [product("P000000001")],
              [campaign("CAM001", "Spring", "email", "Toys", D("100.00"))], [purchase("T00000000000001", "C000000001", D("5.00"))])
    star = StarSchema.from_dir(spark, folder)
    assert star.facts_with().count() == 1
    assert not {"customers", "products", "campaigns"} & set(vars(star))
    star.facts_with("campaign_sk")
    assert {"customers", "products", "campaigns"} & set(vars(star)) == {"campaigns"}
