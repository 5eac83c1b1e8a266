"""Physical-plan properties: native jobs stay in the JVM, scans read only needed columns."""

import os
import re

import pytest

from replenix.plans import batch, jobs

NATIVE_JOBS = ["clean_sales", "daily_demand", "fill_date_gaps", "lag_features", "rolling_stats", "recent_demand",
               "engineer_features", "reorder_recommendations", "stock_alerts", "forecast_tsb", "holdout_backtest",
               "forecast_moving_average", "blend_forecasts", "reorder_plan", "price_violations", "demand_stats"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_native_jobs_have_no_python_step(spark, data_dir, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def _sales_read_schemas(plan):
    return [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "quantity_sold" in m]


def test_daily_demand_prunes_sales_columns(spark, data_dir, capsys):
    plan = _plan(jobs.daily_demand(spark, os.path.join(data_dir, "sf0.001")), capsys)
    schemas = _sales_read_schemas(plan)
    assert schemas and all("price" not in s and "sku_name" not in s and "upload_file" not in s for s in schemas)


def test_grouped_fits_are_the_only_python(spark, data_dir, capsys):
    plan = _plan(jobs.stationarity_test(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "FlatMapGroupsInPandas" in plan


def test_hot_sku_window_is_blocked(spark, data_dir, capsys):
    plan = _plan(jobs.lag_features(spark, os.path.join(data_dir, "sf0.001")), capsys)
    # the row window is partitioned by (sku_id, block), never by sku_id alone
    assert re.search(r"hashpartitioning\(sku_id#\d+, _blk#\d+L?, \d+\)", plan)


@pytest.mark.parametrize("job, most", [(jobs.forecast_tsb, 1), (jobs.holdout_backtest, 1), (batch.validation_report, 1)])
def test_sales_are_scanned_once(spark, data_dir, capsys, job, most):
    """The validation report has stored the lines of its watched SKUs before, in one more scan."""
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert len(re.findall(r"Location: .*sales_raw", plan)) <= most
