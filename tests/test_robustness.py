"""Empty results, missing inputs and hot keys: cases with an answer worked out by hand. Rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from replenix import session
from replenix.operators import inventory, reports, series
from replenix.plans import batch
from replenix.sources.tables import require_columns
from replenix.streaming import stock_alerts

D = dt.date


def test_final_alerts_of_a_batch_without_alerts(spark, scratch):
    as_of = D(2025, 12, 31)
    stock = spark.createDataFrame([("A", "Alpha", 0.0, 5, 3, None, None)], "sku_id string, sku_name string, current_stock double, "
                                  "min_stock_level int, supplier_lead_time int, expiry_date date, last_restock_date date")
    sales = spark.createDataFrame([("A", D(2025, 1, 1), 1.0)], "sku_id string, date date, quantity_sold double")
    primary = spark.createDataFrame([], "sku_id string, supplier_id string, supplier_name string, lead_time_days int, min_order_qty int, supplier_found boolean")
    def arrive(seq, new_stock):
        (spark.createDataFrame([(seq, "A", new_stock, dt.datetime(2025, 12, 1))], "seq long, sku_id string, new_stock double, updated_at timestamp")
         .write.mode("append").parquet(f"{scratch}/inbox"))
        stock_alerts.run_stock_alert_stream(spark, f"{scratch}/inbox", stock, sales, primary, f"{scratch}/out", f"{scratch}/checkpoint", as_of)
    arrive(1, 0.0)
    assert stock_alerts.final_alerts(spark, f"{scratch}/out").count() == 1
    arrive(2, 1000.0)  # the stream restarts on its checkpoint
    assert stock_alerts.final_alerts(spark, f"{scratch}/out").count() == 0


def test_a_cluster_needs_a_shared_work_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
    class Session:
        sparkContext = Context
        conf = {}
    with pytest.raises(ValueError):
        session.work_dir(Session)


def test_missing_columns_are_an_error(spark):
    upload = spark.createDataFrame([("2025-01-01", "A")], "date string, sku_id string")
    with pytest.raises(ValueError, match="quantity_sold"):
        require_columns(upload, batch.UPLOAD_REQUIRED)


def test_safety_stock_counts_a_lead_time_of_at_least_one_day(spark):
    stats = spark.createDataFrame([("A", 2.0), ("B", 2.0), ("C", 2.0)], "sku_id string, std_dev_demand double")
    primary = spark.createDataFrame([("A", 0), ("B", 4)], "sku_id string, lead_time_days int")
    rows = {r["sku_id"]: (r["lead_time_days"], r["safety_stock"]) for r in inventory.safety_stock(stats, primary).collect()}
    assert rows == {"A": (1, 4), "B": (4, 7), "C": (1, 4)}


@pytest.mark.parametrize("id_range", [1, 3, 1000])
def test_positions_within_a_hot_day(spark, id_range):
    rows = [("A", D(2025, 1, 1 + i // 8), i % 5, float(i)) for i in range(16)] + [("A", D(2025, 1, 1), None, 0.0)]
    df = spark.createDataFrame(rows, "sku_id string, date date, record_id long, quantity_sold double")
    got = {(r["date"], r["record_id"], r["quantity_sold"]): r["_pos"] for r in series.series_positions(df, id_range=id_range).collect()}
    order = sorted(((d, i, q) for _, d, i, q in rows), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
    assert got == {r: p for p, r in enumerate(order)}


def test_lead_time_drift(spark):
    lines = [(1, "S", D(2024, 12, 1), D(2024, 12, 5)), (1, "S", D(2024, 12, 1), D(2024, 12, 5)), (2, "S", D(2024, 12, 30), D(2025, 1, 5)),
             (3, "S", D(2025, 3, 1), D(2025, 3, 2)), (4, "S", D(2025, 3, 1), None)]
    df = spark.createDataFrame(lines, "delivery_id long, supplier_id string, order_date date, received_date date")
    rows = reports.supplier_lead_time_drift(df).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [(D(2024, 12, 1), 1, 4.0, None, None), (D(2025, 1, 1), 1, 6.0, 4.0, 2.0), (D(2025, 3, 1), 1, 1.0, None, None)]
