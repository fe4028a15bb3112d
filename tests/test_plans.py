"""Physical plans stay in the JVM and never funnel fact rows through one task."""

import pytest

from adlift.plans import reports

RELATIONAL = ["last_touch_attribution", "linear_attribution", "lift_by_channel", "exposure_summary",
              "welch_t_test", "exposure_tagging", "line_pricing", "campaign_window_reach",
              "key_violations", "orphan_keys", "purchase_duplicates", "model_star_join",
              "exposure_lift_by_category", "campaign_daily_roas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = reports.exposure_summary(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("customer_id", "product_id", "unit_price", "channel"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_dense_keys_follow_id_order(spark, data_root):
    rows = reports.transaction_keys(spark, f"{data_root}/sf0.001").orderBy("transaction_id").collect()
    assert [r.transaction_sk for r in rows] == list(range(1, len(rows) + 1))
