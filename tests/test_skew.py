"""A shared account holding a third of all purchases changes no result."""

import datetime as dt
from collections import defaultdict

import pytest

from adlift.plans import reports

from fixtures import campaign, product, purchase, shopper, write_raw


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Made-up extracts: customer C000000001 makes every third purchase."""
    campaigns = [campaign(f"CAM00{i}", f"C{i}", ["search", "social", "email"][i % 3], "Toys", 1000 * i)
                 for i in range(1, 4)]
    buys = []
    for n in range(1, 601):
        customer = "C000000001" if n % 3 == 0 else f"C{2 + n % 40:09d}"
        campaign_id = [None, "CAM001", "CAM002", "CAM003"][n % 4]
        buys.append(purchase(f"T{n:014d}", customer, 5 + (n * 37) % 200, campaign_id,
                             day=dt.datetime(2024, 1 + n % 12, 1 + n % 28, 9, 0)))
    folder = tmp_path_factory.mktemp("skew")
    write_raw(spark, folder, [shopper(f"C{i:09d}") for i in range(1, 42)], [product("P000000001")],
              campaigns, buys)
    return str(folder), buys


def test_linear_attribution_matches_brute_force(spark, skewed):
    folder, buys = skewed
    seen = defaultdict(set)
    for row in buys:
        customer, campaign_id = row[1], row[9]
        if campaign_id is not None:
            seen[customer].add(campaign_id)
    txn, rev = defaultdict(float), defaultdict(float)
    for row in buys:
        customer, amount, campaign_id = row[1], row[7], row[9]
        if campaign_id is not None:
            n = len(seen[customer])
            txn[campaign_id] += 1 / n
            rev[campaign_id] += float(amount) / n
    got = {r.campaign_id: (r.attributed_transactions, r.attributed_revenue)
           for r in reports.linear_attribution(spark, folder).collect()}
    assert set(got) == set(txn)
    for campaign_id, (t, r) in got.items():
        assert t == pytest.approx(round(txn[campaign_id], 1), abs=0.05 + 1e-9)
        assert r == pytest.approx(round(rev[campaign_id], 2), abs=0.005 + 1e-9)


def test_frequency_of_the_hot_customer(spark, skewed):
    folder, buys = skewed
    rows = {(r.customer_sk, r.ad_exposed): r.txn_count for r in reports.customer_frequency(spark, folder).collect()}
    hot_exposed = sum(1 for b in buys if b[1] == "C000000001" and b[9] is not None)
    hot_organic = sum(1 for b in buys if b[1] == "C000000001" and b[9] is None)
    assert rows[(1, True)] == hot_exposed and rows[(1, False)] == hot_organic
    assert sum(rows.values()) == len(buys)
