"""The demand model learned across SKUs: what it knows, whom it serves, and how well it does."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from replenix.operators import series
from replenix.operators.forecast import shared
from replenix.plans.common import Inputs

START, HORIZON = dt.date(2025, 12, 1), 31
DAILY = "sku_id string, date date, quantity_sold double"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.01"))
    return series.daily_demand(i.sales).select("sku_id", "date", "quantity_sold").persist(), i.t


def predict(daily, t):
    rows = shared.forecast(shared.design(daily, t.products, t.holidays, t.calendar_events, START, HORIZON)).toPandas()
    return rows.set_index(["sku_id", "date"])["yhat"].sort_index()


def test_beats_repeating_the_last_week_and_ignores_later_sales(spark, tables):
    daily, t = tables
    yhat = predict(daily, t)
    sold = daily.toPandas().set_index(["sku_id", "date"])["quantity_sold"]
    actual = sold.reindex(yhat.index).fillna(0.0)
    week_before = [(sku, day - dt.timedelta(7 * ((day - START).days // 7 + 1))) for sku, day in yhat.index]
    repeated = sold.reindex(pd.MultiIndex.from_tuples(week_before)).fillna(0.0).to_numpy()
    assert np.abs(yhat - actual).mean() < np.abs(repeated - actual).mean()
    assert ((yhat - actual) ** 2).mean() < ((repeated - actual) ** 2).mean()
    changed = daily.withColumn("quantity_sold", F.when(F.col("date") >= F.lit(START), 1000.0).otherwise(F.col("quantity_sold")))
    assert np.allclose(predict(changed, t), yhat, atol=2e-6)


def test_every_sku_with_history_gets_a_whole_month(spark, tables):
    daily, t = tables
    odd = [("one day", dt.date(2025, 11, 30), 4.0), ("gone", dt.date(2024, 1, 5), 9.0), ("too late", START, 9.0)]
    yhat = predict(daily.unionByName(spark.createDataFrame(odd, DAILY)), t)
    assert yhat.notna().all() and (yhat >= 0).all()
    assert len(yhat["one day"]) == len(yhat["gone"]) == HORIZON and "too late" not in yhat.index.get_level_values(0)
    assert yhat["one day"].mean() > yhat["gone"].mean()


def test_without_an_earlier_period_the_recent_mean_is_the_forecast(spark, tables):
    young = spark.createDataFrame([("a", dt.date(2025, 11, 29), 4.0), ("a", dt.date(2025, 11, 30), 2.0)], DAILY)
    assert set(predict(young, tables[1])) == {3.0}
    assert predict(young.limit(0), tables[1]).empty


@pytest.mark.parametrize("horizon", [7, 31, 100])
def test_levels_use_only_days_before_their_period(spark, tables, horizon):
    rng = np.random.default_rng(horizon)
    days = [START - dt.timedelta(int(n)) for n in np.flatnonzero(rng.random(260) < 0.4) + 1]
    sold = {day: float(rng.integers(1, 9)) for day in days}
    daily = spark.createDataFrame([("a", day, q) for day, q in sold.items()], DAILY)
    rows = shared.period_levels(daily, tables[1].products, START, horizon).collect()
    oldest = max((START - day).days for day in days)
    assert sorted(r["period"] for r in rows) == list(range((oldest - 1) // horizon + 1))
    for r in rows:
        begin = START - dt.timedelta(r["period"] * horizon)
        known = (begin - min(days)).days
        total = lambda w: sum(q for day, q in sold.items() if 1 <= (begin - day).days <= w)
        level = total(28) / min(known, 28)
        for w in shared.WINDOWS:
            assert r[f"mean_{w}"] == pytest.approx((total(w) + 14 * level) / (min(known, w) + 14))


def test_design_rows_are_made_in_many_tasks(spark, tables):
    """Few short rows unfold into all days of all SKUs, which may not happen in one task."""
    daily, t = tables
    design = shared.design(daily, t.products, t.holidays, t.calendar_events, START, HORIZON)
    assert design.select(F.spark_partition_id().alias("part")).distinct().count() > 4
