"""The hand-checkable sixteen-purchase fixture pins attribution and the tests."""

import pytest

from adlift.plans import reports

from fixtures import golden


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    return golden(spark, tmp_path_factory.mktemp("golden"))


def test_exposure_summary(spark, gold):
    rows = {r.ad_exposed: r for r in reports.exposure_summary(spark, gold).collect()}
    assert rows[True].txn_count == 7 and float(rows[True].avg_order_value) == 81.43
    assert float(rows[True].total_revenue) == 570.00
    assert rows[False].txn_count == 9 and float(rows[False].avg_order_value) == 71.11
    assert float(rows[False].total_revenue) == 640.00


def test_attribution_results_rows_and_order(spark, gold):
    rows = reports.attribution_results(spark, gold).collect()
    got = [(r.attribution_model, r.campaign_id, r.attributed_transactions, r.attributed_revenue,
            r.avg_order_value, r.roas) for r in rows]
    assert got == [
        ("last_touch", "CAM002", 2.0, 230.0, 115.0, 0.46),
        ("last_touch", "CAM001", 3.0, 210.0, 70.0, 0.21),
        ("last_touch", "CAM003", 2.0, 130.0, 65.0, 0.065),
        ("linear_mta", "CAM002", 1.3, 210.0, 161.54, 0.42),
        ("linear_mta", "CAM001", 1.2, 80.0, 66.67, 0.08),
        ("linear_mta", "CAM003", 0.8, 50.0, 62.5, 0.025),
    ]


def test_linear_credit_does_not_conserve_revenue(spark, gold):
    linear = sum(r.attributed_revenue for r in reports.linear_attribution(spark, gold).collect())
    last = sum(r.attributed_revenue for r in reports.last_touch_attribution(spark, gold).collect())
    assert last == 570.0 and linear == 340.0


def test_campaigns_per_customer(spark, gold):
    got = {r.customer_sk: r.num_campaigns for r in reports.campaigns_per_customer(spark, gold).collect()}
    assert got == {1: 3, 2: 1, 3: 2}


def test_lift_by_channel(spark, gold):
    rows = reports.lift_by_channel(spark, gold).collect()
    assert [r.channel for r in rows] == ["social", "organic", "search"]
    social, organic, search = rows
    assert (social.txn_count, social.total_revenue, social.avg_aov, social.lift_vs_organic_pct) == (2, 230.0, 115.0, 61.72)
    assert organic.txn_count == 9 and organic.lift_vs_organic_pct == 0.0
    assert organic.avg_aov == pytest.approx(640 / 9)
    assert search.txn_count == 5 and search.avg_aov == 68.0
    assert search.lift_vs_organic_pct == pytest.approx(-4.38, abs=0.01)


def test_ab_test_results(spark, gold):
    welch, chi = reports.ab_test_results(spark, gold).collect()
    assert welch.test == "Welch t-test (AOV)" and welch.metric == "Avg Order Value"
    assert (welch.exposed_value, welch.organic_value, welch.lift_pct) == (81.43, 71.11, 14.51)
    assert (welch.statistic, welch.p_value, welch.significant) == (0.3792, 0.7114, False)
    assert chi.test == "Chi-square (purchase frequency)" and chi.metric == "Txns per Customer"
    assert (chi.exposed_value, chi.organic_value, chi.lift_pct) == (2.33, 3.0, -22.22)
    assert (chi.statistic, chi.p_value, chi.significant) == (0.0, 1.0, False)


def test_welch_degrees_of_freedom(spark, gold):
    row = reports.welch_t_test(spark, gold).collect()[0]
    assert row.df == pytest.approx(11.6246, abs=1e-4)
    assert (row.n_exposed, row.n_organic) == (7, 9)


def test_median_and_contingency(spark, gold):
    assert reports.median_frequency(spark, gold).collect()[0].median_txn_count == 2.5
    cells = {(r.ad_exposed, r.high_freq): r.pairs for r in reports.frequency_contingency(spark, gold).collect()}
    assert cells == {(False, False): 1, (False, True): 2, (True, False): 2, (True, True): 1}


def test_top_campaign_display(spark, gold):
    rows = {(r.attribution_model, r.rank): r for r in reports.top_campaign_display(spark, gold).collect()}
    first = rows[("last_touch", 1)]
    assert (first.name_label, first.channel, first.revenue_label, first.roas_label) == ("Beta", "social", "$230.00", "0.46")
    third = rows[("last_touch", 3)]
    assert (third.name_label, third.revenue_label, third.roas_label) == ("Gamma", "$130.00", "0.07")
    assert rows[("linear_mta", 2)].revenue_label == "$80.00" and len(rows) == 6
