"""Hours out of stock: hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from replenix.operators.availability import stock_availability

END = dt.date(2025, 12, 11)
COUNTS = "sku_id string, loaded_at string, current_stock double"
UPDATES = "sku_id string, updated_at string, seq long, new_stock double"


def result(spark, counts, updates):
    counts = spark.createDataFrame(counts, COUNTS).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    updates = spark.createDataFrame(updates, UPDATES).withColumn("updated_at", F.to_timestamp("updated_at"))
    rows = stock_availability(counts, updates, END).collect()
    return {r["sku_id"]: tuple(r)[2:] for r in rows}


def test_a_spell_spans_readings_and_days(spark):
    counts = [("a", "2025-12-01 00:00:00", 10.0)]
    updates = [("a", "2025-12-02 00:00:00", 1, 0.0), ("a", "2025-12-02 12:00:00", 2, -5.0), ("a", "2025-12-05 00:00:00", 3, 0.0),
               ("a", "2025-12-06 00:00:00", 4, 20.0), ("a", "2025-12-10 00:00:00", 5, 0.0)]
    # Out from 2 to 6 December and from the 10th to the end; 10 units for a day, 20 for four days.
    assert result(spark, counts, updates)["a"] == (240.0, 120.0, 50.0, 2, 96.0, 9.0)


def test_repeating_the_level_changes_nothing(spark):
    counts = [("a", "2025-12-01 00:00:00", 8.0), ("a", "2025-12-03 00:00:00", 0.0)]
    again = [("a", "2025-12-02 07:00:00", 1, 8.0), ("a", "2025-12-03 09:00:00", 2, 0.0), ("a", "2025-12-08 00:00:00", 3, 0.0)]
    assert result(spark, counts, []) == result(spark, counts, again) == {"a": (240.0, 192.0, 80.0, 1, 192.0, 1.6)}


def test_readings_at_one_instant(spark):
    at = "2025-12-01 00:00:00"
    counts = [("counts", at, 3.0), ("counts", at, 7.0), ("both", at, 9.0)]
    updates = [("both", at, 1, 5.0), ("both", at, 2, 4.0), ("both", at, 2, 4.0)]
    got = result(spark, counts, updates)
    assert got["counts"][-1] == 7.0 and got["both"][-1] == 4.0


def test_rows_that_are_no_readings(spark):
    counts = [("a", "2025-12-10 00:00:00", 1.0), ("a", "2025-12-11 00:00:00", 0.0), ("a", None, 0.0), (None, "2025-12-01 00:00:00", 1.0),
              ("empty", "2025-12-01 00:00:00", None)]
    updates = [("a", "2025-12-10 06:00:00", 1, None), ("never counted", "2025-12-01 00:00:00", 1, 5.0), ("empty", "2025-12-02 00:00:00", 1, 5.0)]
    assert result(spark, counts, updates) == {"a": (24.0, 0.0, 0.0, 0, 0.0, 1.0)}
    assert result(spark, [], []) == {}
