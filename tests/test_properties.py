"""Invariants of attribution and the exposure tests on generated purchases."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlift import schemas
from adlift.operators import attribution as attr
from adlift.operators import experiments as exp
from adlift.operators import warehouse as wh

from fixtures import campaign

CAMPAIGNS = ["CAM001", "CAM002", "CAM003", "CAM004"]

purchase_rows = st.lists(
    st.tuples(st.integers(1, 6),                                   # customer number
              st.one_of(st.none(), st.sampled_from(CAMPAIGNS)),    # campaign, or organic
              st.one_of(st.none(), st.integers(1, 50000))),        # amount in cents, or missing
    min_size=1, max_size=40)


def _fact(spark, rows):
    dims = spark.createDataFrame([campaign(c, f"N{c}", "search", "Toys", 1000) for c in CAMPAIGNS],
                                 schemas.CAMPAIGNS.schema)
    dim = wh.build_dimension(dims, schemas.CAMPAIGNS).table
    keyed = {r.campaign_id: r.campaign_sk for r in dim.collect()}
    data = [(i, c, keyed.get(k), None if a is None else Decimal(a) / 100, k is not None)
            for i, (c, k, a) in enumerate(rows)]
    fact = spark.createDataFrame(
        data, "transaction_sk long, customer_sk long, campaign_sk long, total_amount decimal(12,2), ad_exposed boolean")
    return fact, dim


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=purchase_rows)
def test_attribution_invariants(spark, rows):
    fact, dim = _fact(spark, rows)
    exposed_revenue = sum((a or 0) for _, k, a in rows if k is not None) / 100
    last = attr.last_touch_attribution(fact, dim).collect()
    linear = attr.linear_attribution(fact, dim).collect()
    assert sum(r.attributed_revenue for r in last) == pytest.approx(exposed_revenue)
    assert sum(r.attributed_revenue for r in linear) <= exposed_revenue + 0.005 * max(len(linear), 1)
    assert sum(r.attributed_transactions for r in last) == sum(1 for _, k, _ in rows if k is not None)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=purchase_rows)
def test_results_do_not_depend_on_partitioning(spark, rows):
    fact, dim = _fact(spark, rows)
    spread = fact.repartition(5, "transaction_sk")
    for op in (lambda f: attr.linear_attribution(f, dim), lambda f: exp.lift_by_channel(f, dim),
               lambda f: exp.exposure_summary(f)):
        assert sorted(map(tuple, op(fact).collect())) == sorted(map(tuple, op(spread).collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=purchase_rows)
def test_median_matches_sorted_counts(spark, rows):
    fact, _dim = _fact(spark, rows)
    freq = exp.customer_frequency(fact)
    counts = sorted(r.txn_count for r in freq.collect())
    n = len(counts)
    expected = (counts[(n - 1) // 2] + counts[n // 2]) / 2
    assert exp.median_frequency(freq).collect()[0].median_txn_count == expected
    assert sum(r.pairs for r in exp.frequency_contingency(freq, exp.median_frequency(freq)).collect()) == n
