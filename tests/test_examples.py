"""Hand-worked examples of the cleaning, series, forecast and inventory rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from replenix.functions import parsing
from replenix.operators import cleaning, inventory as inv, series
from replenix.operators.forecast import native

D = dt.date


def test_price_parsing(spark):
    df = spark.createDataFrame([("1,250.50",), (" 1.5m ",), ("M",), ("$5",), ("5D",), (None,), ("N/A",), ("NaN",),
                                ("Infinity",), ("2.47m",), (" 6.18 ",), ("-3",)], "p string")
    got = [r[0] for r in df.select(parsing.parse_price(F.col("p"))).collect()]
    assert got == [1250.5, 1500000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2470000.0, 6.18, -3.0]


def test_price_fill_none_keeps_null(spark):
    df = spark.createDataFrame([("abc",)], "p string")
    assert df.select(parsing.parse_price(F.col("p"), fill=None)).first()[0] is None


def test_sku_aliases_and_case(spark):
    aliases = spark.createDataFrame([("blue pen", "PEN_BLUE"), ("roller 5kg", "MEALIE_ROLLER_5KG")], "alias string, sku_id string")
    df = spark.createDataFrame([(1, "Blue Pen"), (2, "Sugar_2kg"), (3, " roller 5kg"), (4, None)], "id int, sku_id string")
    got = {r.id: r.sku_id for r in cleaning.normalize_skus(df, aliases).collect()}
    assert got == {1: "PEN_BLUE", 2: "SUGAR_2KG", 3: " ROLLER 5KG", 4: None}
    low = {r.id: r.sku_id for r in cleaning.normalize_skus(df, aliases, case="lower").collect()}
    assert low[2] == "sugar_2kg"


def test_sales_dates_day_first(spark):
    df = spark.createDataFrame([(1, "02/01/2025"), (2, "2025-01-13"), (3, "31/02/2025"), (4, "1/13/2025"), (5, None)],
                               "id int, date string")
    got = {r.id: r.date for r in cleaning.normalize_dates(df, ["date"]).collect()}
    assert got == {1: D(2025, 1, 2), 2: D(2025, 1, 13)}


def test_inventory_dates_month_first_keep_rows(spark):
    df = spark.createDataFrame([("A", "2/19/2027", "13/45/2025"), ("B", "", None)],
                               "sku_id string, expiry_date string, last_restock_date string")
    rows = {r.sku_id: r for r in inv.normalize_inventory_dates(df).collect()}
    assert rows["A"].expiry_date == D(2027, 2, 19) and rows["A"].last_restock_date is None
    assert rows["A"].restock_valid is False and rows["B"].expiry_valid is True


def test_calendar_flags(spark):
    df = spark.createDataFrame([(D(2025, 1, 31),), (D(2025, 1, 30),), (D(2025, 4, 25),)], "date date")
    out = cleaning.calendar_flags(df).withColumn("late", cleaning.calendar.is_payday(F.col("date"), "late_month"))
    got = [(r.is_payday, r.late, r.is_border_day) for r in out.orderBy("date").collect()]
    assert got == [(False, True, False), (True, True, False), (False, False, True)]


def test_date_features(spark):
    df = spark.createDataFrame([("X", D(2024, 12, 30))], "sku_id string, date date")
    r = cleaning.date_features(df).first()
    assert (r.year, r.week_of_year, r.day_of_week, r.school_term, r.daily_sku_id_date) == (2024, 1, 0, "Term3", "X_20241230")


def test_price_bands_modes(spark):
    bands = spark.createDataFrame([("S", 1.5, 2.6)], "sku_id string, min_price double, max_price double")
    df = spark.createDataFrame([(i, "S", p) for i, p in enumerate([1.0, 2.6, 3.0, None])] + [(9, "T", 99.0)],
                               "record_id int, sku_id string, price double")
    auto = [r.price for r in cleaning.enforce_price_bands(df, bands, "auto").orderBy("record_id").collect()]
    null = [r.price for r in cleaning.enforce_price_bands(df, bands, "null").orderBy("record_id").collect()]
    assert auto == [1.5, 2.6, 2.6, None, 99.0]
    assert null == [None, 2.6, None, None, 99.0]
    twice = cleaning.enforce_price_bands(cleaning.enforce_price_bands(df, bands).drop("price_before"), bands)
    assert [r.price for r in twice.orderBy("record_id").collect()] == auto
    audit = {r.record_id: r.action for r in cleaning.price_audit_log(cleaning.enforce_price_bands(df, bands, "auto").withColumn("date", F.lit(None).cast("date"))).collect()}
    assert audit == {0: "FLOORED", 2: "CAPPED"}


def _lines(spark, qs, sku="A"):
    rows = [(i, D(2025, 1, 1) + dt.timedelta(days=i), sku, float(q)) for i, q in enumerate(qs)]
    return spark.createDataFrame(rows, "record_id long, date date, sku_id string, quantity_sold double")


def test_rolling_stats(spark):
    r = series.rolling_stats(_lines(spark, [10, 12, 14])).orderBy("date").collect()
    assert [x.rolling_mean for x in r] == [10, 11, 12]
    assert r[0].rolling_std is None and math.isclose(r[1].rolling_std, 1.414214, rel_tol=1e-6) and r[2].rolling_std == 2


def test_zscore(spark):
    daily = _lines(spark, [10] * 11 + [100]).select("sku_id", "date", "quantity_sold")
    flagged = series.zscore_anomalies(daily).where("is_anomaly").collect()
    assert len(flagged) == 1 and math.isclose(flagged[0].z, 3.175426, rel_tol=1e-6)


def test_seasonal_indices(spark):
    dense = _lines(spark, [1, 2, 3, 1, 2, 3]).select("sku_id", "date", "quantity_sold")
    got = [r.seasonal_index for r in series.seasonal_indices(dense, 3).orderBy("pos").collect()]
    assert got == pytest.approx([0.5, 1.0, 1.5])
    short = _lines(spark, [1, 2, 3, 1, 2]).select("sku_id", "date", "quantity_sold")
    assert [r.seasonal_index for r in series.seasonal_indices(short, 3).collect()] == [1.0, 1.0, 1.0]


def test_moving_average_forecast(spark):
    recent = series.recent_demand(_lines(spark, [10, 12, 14]).withColumn("sku_name", F.lit("a")))
    f = native.forecast_moving_average(recent, D(2025, 12, 31), 7).orderBy("date").collect()
    assert [r.yhat for r in f] == [12, 12, 13, 12, 11, 10, 11]
    assert math.isclose(f[0].yhat_lower, 8.08, rel_tol=1e-9) and math.isclose(f[0].yhat_upper, 15.92, rel_tol=1e-9)
    with pytest.raises(ValueError):
        native.forecast_moving_average(recent, D(2025, 12, 31), 0)


def test_tsb_closed_form(spark):
    daily = _lines(spark, [4, 0, 0, 6, 0, 2]).select("sku_id", "date", "quantity_sold").where("quantity_sold != 0")
    f = native.forecast_tsb(daily, 30).collect()
    assert len(f) == 30 and f[0].date == D(2025, 1, 7)
    assert f[0].yhat == pytest.approx(3.070530, rel=1e-6)
    assert f[0].yhat_lower == pytest.approx(2.456424, rel=1e-6) and f[0].yhat_upper == pytest.approx(3.684636, rel=1e-6)


def test_tsb_matches_recursion_on_random_series(spark):
    import random
    rnd = random.Random(7)
    qs = [rnd.choice([0, 0, 0, 1, 2, 5]) for _ in range(60)]
    qs[0], qs[-1] = 3, 2  # a series runs from its first to its last sale
    daily = _lines(spark, qs).select("sku_id", "date", "quantity_sold").where("quantity_sold != 0")
    p = z = None
    for x in qs:
        o = 1.0 if x > 0 else 0.0
        p = o if p is None else p + 0.1 * (o - p)
        if x > 0:
            z = x if z is None else z + 0.1 * (x - z)
    assert native.forecast_tsb(daily).first().yhat == pytest.approx(p * z, rel=1e-9)


def test_metrics(spark):
    a = spark.createDataFrame([("A", D(2025, 1, d), v) for d, v in [(1, 10.0), (2, 0.0), (3, 20.0)]], "sku_id string, date date, actual double")
    p = spark.createDataFrame([("A", D(2025, 1, d), v) for d, v in [(1, 12.0), (2, 1.0), (3, 15.0)]], "sku_id string, date date, predicted double")
    m = native.forecast_metrics(a, p).first()
    assert (m.mape, m.accuracy) == (pytest.approx(22.5), pytest.approx(77.5))
    assert m.rmse == pytest.approx(3.162278, rel=1e-6) and m.mae == pytest.approx(2.666667, rel=1e-6)
    assert m.bias == pytest.approx(-0.666667, rel=1e-5)


def test_inverse_mape_weights(spark):
    cand = spark.createDataFrame([("A", "x"), ("A", "y"), ("A", "z")], "sku_id string, model string")
    met = spark.createDataFrame([("A", "x", 10.0), ("A", "z", 25.0)], "sku_id string, model string, mape double")
    w = {r.model: r.weight for r in native.inverse_mape_weights(cand, met).collect()}
    assert w["x"] == pytest.approx(0.666667, rel=1e-5) and w["y"] == pytest.approx(0.066667, rel=1e-4)
    assert w["z"] == pytest.approx(0.266667, rel=1e-5) and sum(w.values()) == pytest.approx(1.0)


def test_blend(spark):
    f = spark.createDataFrame([("A", "m1", D(2025, 1, 1), 20.681221, 1.0, 2.0), ("A", "m2", D(2025, 1, 1), 16.209883, 1.0, 2.0)],
                              "sku_id string, model string, date date, yhat double, yhat_lower double, yhat_upper double")
    r = native.blend_forecasts(f, {"m1": 0.7, "m2": 0.3}).first()
    assert r.yhat == pytest.approx(19.33982, rel=1e-6)


def _supply(spark, lead="4", moq="24"):
    mapping = spark.createDataFrame([("A", "S1", "Sup", True, 1.0, None)], "sku_id string, supplier_id string, supplier_name string, is_primary_supplier boolean, contract_price_multiplier double, payment_terms string")
    sup = spark.createDataFrame([("S1", "Sup", None, lead, moq, "[]", "x")], "supplier_id string, name string, contact string, lead_time_days string, min_order_qty string, primary_products string, location string")
    return inv.primary_suppliers(mapping, sup)


def test_safety_stock(spark):
    stats = series.demand_stats(_lines(spark, [10, 12, 14]))
    assert inv.safety_stock(stats, _supply(spark, "4")).first().safety_stock == 7
    assert inv.safety_stock(stats, _supply(spark, "4"), 0.90).first().safety_stock == 6
    assert inv.safety_stock(stats, _supply(spark, "0")).first().safety_stock == 4
    one = series.demand_stats(_lines(spark, [10]))
    assert inv.safety_stock(one, _supply(spark, "4")).first().safety_stock == 0


def _inventory(spark, stocks, min_level=30):
    return spark.createDataFrame([(f"A{i}" if i else "A", "n", float(s), min_level, 9, None, None) for i, s in enumerate(stocks)],
                                 "sku_id string, sku_name string, current_stock double, min_stock_level int, supplier_lead_time int, expiry_date date, last_restock_date date")


def test_reorder_plan(spark):
    sales = _lines(spark, [10, 12, 14])
    stats = series.demand_stats(sales)
    primary = _supply(spark)
    safety = inv.safety_stock(stats, primary)
    fc = spark.createDataFrame([("A", "tsb", D(2025, 3, d), 12.5, 10.0, 15.0) for d in range(1, 31)],
                               "sku_id string, model string, date date, yhat double, yhat_lower double, yhat_upper double")
    got = []
    for stock in (20, 55, 56):
        r = inv.reorder_plan(_inventory(spark, [stock]), stats, safety, primary, fc).first()
        got.append((r.reorder_point, r.reorder_quantity))
    assert got == [(55, 37), (55, 24), (55, 0)]


def test_reorder_recommendations_and_alerts(spark):
    sales = _lines(spark, [10, 12, 14])
    r = inv.reorder_recommendations(_inventory(spark, [20]), sales, _supply(spark)).first()
    assert (r.safety_stock, r.reorder_point, r.reorder_quantity, r.days_of_supply) == (36, 84, 196, 1)
    tiers = []
    for s in (0, 18, 36, 84, 85):
        recs = inv.reorder_recommendations(_inventory(spark, [s]), sales, _supply(spark))
        a = inv.stock_alerts(recs).collect()
        tiers.append((a[0].alert_type, a[0].severity) if a else None)
    assert tiers == [("Critical", "high"), ("Critical", "high"), ("Low Stock", "medium"), ("Reorder Point", "low"), None]


def test_unmapped_sku_defaults(spark):
    sales = spark.createDataFrame([], "record_id long, date date, sku_id string, quantity_sold double")
    primary = _supply(spark).where("false")
    r = inv.reorder_recommendations(_inventory(spark, [0], min_level=None), sales, primary).first()
    assert (r.supplier_name, r.lead_time_days, r.min_order_qty, r.avg_daily_demand) == ("Unknown Supplier", 9, 50, 5.0)
    assert r.safety_stock == 15 and r.reorder_needed


def test_stockout_alerts(spark):
    inventory = spark.createDataFrame([("A", 15.0), ("B", 50.0), ("C", 100.0)], "sku_id string, current_stock double")
    lower = [8, 7, 6, 5, 4]
    rows = [("A", "tsb", D(2025, 1, 1 + i), 1.0, float(v), 2.0) for i, v in enumerate(lower)]
    rows += [("B", "tsb", D(2025, 1, 1 + i), 1.0, 4.0, 2.0) for i in range(5)]
    fc = spark.createDataFrame(rows, "sku_id string, model string, date date, yhat double, yhat_lower double, yhat_upper double")
    got = inv.stockout_alerts(inventory, fc, D(2025, 1, 1), days=5).collect()
    assert [(r.sku_id, r.projected_demand_threshold) for r in got] == [("A", 30.0)]


def test_primary_supplier_rules(spark):
    mapping = spark.createDataFrame([("A", "S2", "m2", True), ("A", "S1", "m1", True), ("B", "S9", "m9", True),
                                     ("C", "S1", "m1", None)],
                                    "sku_id string, supplier_id string, supplier_name string, is_primary_supplier boolean")
    sup = spark.createDataFrame([("S1", "One", " 5", "24.0"), ("S2", "Two", "n/a", "5 days")],
                                "supplier_id string, name string, lead_time_days string, min_order_qty string")
    got = {r.sku_id: (r.supplier_id, r.supplier_name, r.supplier_found, r.lead_time_days, r.min_order_qty)
           for r in inv.primary_suppliers(mapping, sup).collect()}
    assert got == {"A": ("S1", "One", True, 5, 24), "B": ("S9", "m9", False, 1, 1)}


def test_purchase_orders_group_lines_per_supplier(spark):
    recs = spark.createDataFrame([("B", "b", 10, True, "S1"), ("A", "a", 0, True, "S1"), ("C", "c", 5, False, "S2")],
                                 "sku_id string, sku_name string, reorder_quantity long, reorder_needed boolean, supplier_name string")
    po = inv.purchase_orders(recs, D(2025, 12, 31)).collect()
    assert len(po) == 1 and [i.sku_id for i in po[0].items] == ["A", "B"]
    assert (po[0].n_lines, po[0].total_items, po[0].estimated_total) == (2, 10, 50.0)
    with pytest.raises(ValueError):
        inv.purchase_orders(recs, D(2025, 12, 31), sku_ids=[])
