"""Each query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from adlift.operators.quality import InputGateError
from adlift.plans import reports
from adlift.plans.sql import reference_sql

from helpers import assert_same, duck, spark_rows

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = duck(data_dir).execute(SQL[name]).fetchall()
    if name == "daily_measurement_run" and any(r[2] != "ok" for r in duck(data_dir).execute(SQL["raw_input_gate"]).fetchall()):
        with pytest.raises(InputGateError):
            reports.daily_measurement_run(spark, data_dir)
        return
    actual = getattr(reports, name)(spark, data_dir)
    assert_same(spark_rows(actual), expected, places=6)
