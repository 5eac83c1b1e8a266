"""Report branches: trend grains and label capping, histogram edges, one-row reports on empty input."""

import datetime as dt
import re

from replenix.operators import reports

D = dt.date


def _sales(spark, days):
    rows = [(i, d, "A", 1.0, 2.0) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "record_id long, date date, sku_id string, quantity_sold double, price double")


def test_trend_grains(spark):
    s = _sales(spark, [D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 2), D(2025, 2, 27), D(2025, 12, 31)])
    daily = {r.bucket_end: r.n_rows for r in reports.sales_trend(s, D(2025, 1, 1), D(2025, 1, 20)).collect()}
    assert daily == {D(2025, 1, 1): 1, D(2025, 1, 2): 2}
    weekly = {r.bucket_end: r.n_rows for r in reports.sales_trend(s, D(2025, 1, 1), D(2025, 12, 31)).collect()}
    # 2025-01-01 is a Wednesday: its week ends Sunday 5 January; the last week is capped at the end date
    assert weekly == {D(2025, 1, 5): 3, D(2025, 3, 2): 1, D(2025, 12, 31): 1}
    monthly = {r.bucket_end: r.units for r in reports.sales_trend(s, D(2024, 1, 1), D(2025, 12, 31)).collect()}
    assert monthly == {D(2025, 1, 31): 3.0, D(2025, 2, 28): 1.0, D(2025, 12, 31): 1.0}


def test_histogram_edges(spark):
    same = spark.createDataFrame([(5,), (5,), (5,)], "days_of_supply long")
    rows = reports.supply_histogram(same).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].n_skus == 3 and sum(r.n_skus for r in rows) == 3
    spread = spark.createDataFrame([(0,), (10,), (20,), (999,)], "days_of_supply long")
    rows = reports.supply_histogram(spread).orderBy("bin").collect()
    assert rows[-1].n_skus == 1 and rows[-1].bin_high == 999 and sum(r.n_skus for r in rows) == 4


def test_one_row_reports_on_empty_input(spark):
    sales = spark.createDataFrame([], "quantity_sold double")
    inv = spark.createDataFrame([], "sku_id string, current_stock double")
    recs = spark.createDataFrame([], "sku_id string, reorder_needed boolean, days_of_supply long, current_stock double, reorder_quantity long")
    alerts = spark.createDataFrame([], "sku_id string")
    r = reports.dashboard_kpis(sales, inv, recs, alerts).collect()
    assert len(r) == 1 and tuple(r[0]) == (0.0, 0.0, 0, 0, 0)
    o = reports.reorder_overview(recs).first()
    assert (o.n_reorder, o.n_ok, o.total_reorder_quantity, o.mean_stock) == (0, 0, 0, None)


def test_sales_summary_growth(spark):
    s = _sales(spark, [D(2025, 7, 1), D(2025, 7, 2), D(2025, 6, 30), D(2024, 12, 28)])
    r = reports.sales_summary(s, D(2025, 7, 1), D(2025, 12, 31)).first()
    assert (r.units, r.prior_units, r.growth_pct, r.revenue) == (2.0, 1.0, 100.0, 4.0)


def test_profile_counts_duplicate_rows_without_moving_their_text(spark, capsys):
    rows = [("a", None), (None, "a"), ("a", "b"), ("a", "b"), (None, None), (None, None), ("b", "a")]
    found = reports.profile_table(spark.createDataFrame(rows, "x string, y string"))
    assert {(r.column_name, r.n_rows, r.n_null, r.n_distinct, r.n_duplicate_rows) for r in found.collect()} == {("x", 7, 3, 2, 2), ("y", 7, 3, 2, 2)}
    found.explain("formatted")
    assert not re.search(r"hashpartitioning\(x#\d+, y#\d+", capsys.readouterr().out)
