"""Keyed loads, snapshots and write jobs over the sf0.001 tables."""

import os

from replenix.plans import batch, loading
from replenix.sources import loads


def test_insert_missing_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("S1", "old")], "k string, v string")
    batch_df = spark.createDataFrame([("S1", "new"), ("S2", "b"), ("S2", "a")], "k string, v string")
    got = sorted(tuple(r) for r in loads.insert_missing(stored, batch_df, ["k"]).collect())
    assert got == [("S1", "old"), ("S2", "a")]


def test_keyed_loads_are_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = loading.insert_missing_suppliers(spark, root, out=scratch)
    again = loading.insert_missing_suppliers(spark, root, out=scratch)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.select("supplier_id").distinct().count() == first.count()


def test_append_sales_doubles_on_second_load(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    once = loading.append_sales(spark, root, out=scratch).count()
    twice = loading.append_sales(spark, root, out=scratch).count()
    assert twice == 2 * once


def test_initial_load_counts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r.table_name: r.n_rows for r in loading.initial_load(spark, root, out=scratch).collect()}
    assert set(counts) == {"products", "sales", "inventory", "suppliers", "sku_suppliers", "calendar_events"}
    assert counts["inventory"] == loading.upsert_inventory(spark, root).count()
    assert os.path.isdir(os.path.join(scratch, "integrity_report"))


def test_upload_requires_columns(spark, data_dir):
    import pytest
    root = os.path.join(data_dir, "sf0.001")
    bad = spark.createDataFrame([("2025-01-01",)], "date string")
    with pytest.raises(ValueError):
        batch.upload_sales(spark, root, upload=bad)


def test_insert_missing_events_by_date_and_name(spark):
    import datetime as dt
    d = dt.date(2025, 1, 1)
    stored = spark.createDataFrame([(d, "New Year", 1.5)], "date date, name string, impact double")
    batch_df = spark.createDataFrame([(d, "New Year", 9.9), (d, "Sale", 1.2), (d, "Sale", 1.2)],
                                     "date date, name string, impact double")
    got = sorted(tuple(r) for r in loads.insert_missing(stored, batch_df, ["date", "name"]).collect())
    assert got == [(d, "New Year", 1.5), (d, "Sale", 1.2)]
    again = loads.insert_missing(spark.createDataFrame(got, stored.schema), batch_df, ["date", "name"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_upsert_by_key_replaces_stored_rows(spark):
    stored = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "sku_id string, current_stock double")
    batch_df = spark.createDataFrame([("B", 5.0), ("C", 7.0)], "sku_id string, current_stock double")
    got = sorted(tuple(r) for r in loads.upsert_by_key(stored, batch_df).collect())
    assert got == [("A", 1.0), ("B", 5.0), ("C", 7.0)]
