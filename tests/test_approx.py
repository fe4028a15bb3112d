"""Approximate reach, median and deciles stay within their stated error of exact values."""

import bisect

from adlift.plans import reports
from adlift.plans.sql import reference_sql

from helpers import duck


def _ranks(sorted_values, v):
    """1-based positions a value occupies in an ascending list (empty when absent)."""
    lo = bisect.bisect_left(sorted_values, v)
    hi = bisect.bisect_right(sorted_values, v)
    return range(lo + 1, hi + 1)


def test_approx_campaign_reach_within_ten_percent(spark, data_root):
    data_dir = f"{data_root}/odd"
    sql = reference_sql()["fact_with_campaign"].replace(
        "SELECT * FROM fwc",
        "SELECT campaign_id, count(DISTINCT customer_sk), count(*) FROM fwc "
        "WHERE ad_exposed AND customer_sk IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1")
    exact = {c: (d, n) for c, d, n in duck(data_dir).execute(sql).fetchall()}
    got = {r.campaign_id: (r.approx_customers, r.purchases)
           for r in reports.approx_campaign_reach(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for campaign, (approx, purchases) in got.items():
        distinct, rows = exact[campaign]
        assert purchases == rows and approx >= 1
        assert abs(approx - distinct) <= 0.1 * distinct


def test_approx_median_rank(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = sorted(r[2] for r in duck(data_dir).execute(reference_sql()["customer_frequency"]).fetchall())
    row = reports.approx_median_frequency(spark, data_dir).collect()[0]
    n = len(counts)
    assert row.pairs == n
    assert any(abs(k - n / 2) <= 0.01 * n for k in _ranks(counts, row.approx_median_txn_count))


def test_approx_deciles_rank_and_order(spark, data_root):
    data_dir = f"{data_root}/odd"
    sql = reference_sql()["fact_transactions_build"].replace(
        "SELECT * FROM fact", "SELECT ad_exposed, total_amount FROM fact WHERE total_amount IS NOT NULL")
    amounts = {}
    for arm, amount in duck(data_dir).execute(sql).fetchall():
        amounts.setdefault(arm, []).append(amount)
    rows = reports.approx_order_value_quantiles(spark, data_dir).orderBy("ad_exposed", "quantile").collect()
    for arm, values in amounts.items():
        values.sort()
        mine = [r for r in rows if r.ad_exposed == arm]
        assert [r.quantile for r in mine] == [round(0.1 * i, 1) for i in range(1, 10)]
        assert all(r.n == len(values) for r in mine)
        assert [r.value for r in mine] == sorted(r.value for r in mine)
        for r in mine:
            n = len(values)
            assert any(abs(k - r.quantile * n) <= 0.01 * n for k in _ranks(values, r.value))
