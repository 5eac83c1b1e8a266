"""Streams equal their batch twins, including after a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from replenix.operators import cleaning, inventory as inv, series
from replenix.plans.common import Inputs
from replenix.streaming import daily_demand as dd
from replenix.streaming import stock_alerts as sa


def _stage(df, inbox, order, n):
    df.repartitionByRange(n, order).write.mode("overwrite").parquet(inbox)


def test_daily_stream_matches_batch_and_survives_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    i = Inputs(spark, root)
    raw = i.t.sales_raw
    first, second = raw.where(F.col("received_at") < "2025-01-01"), raw.where(F.col("received_at") >= "2025-01-01")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(first, inbox, "received_at", 3)
    dd.run_daily_demand_stream(spark, inbox, i.t.sku_aliases, i.t.holidays, out, ckpt)
    before = sorted(map(tuple, dd.daily_demand_result(spark, out).collect()))
    assert dd.compact(spark, out) is not None
    assert sorted(map(tuple, dd.daily_demand_result(spark, out).collect())) == before
    # restart on the same checkpoint with more files: nothing counted twice
    second.repartitionByRange(3, "received_at").write.mode("append").parquet(inbox)
    dd.run_daily_demand_stream(spark, inbox, i.t.sku_aliases, i.t.holidays, out, ckpt)
    dd.run_daily_demand_stream(spark, inbox, i.t.sku_aliases, i.t.holidays, out, ckpt)
    got = dd.daily_demand_result(spark, out)
    cs = cleaning.clean_sales(raw, i.t.sku_aliases, i.t.holidays, extra=("received_at",))
    twin = series.daily_demand(cs.where(~dd.late_condition(3)))
    assert got.exceptAll(twin).count() == 0 and twin.exceptAll(got).count() == 0
    late = dd.late_lines(spark, out).count()
    assert late == cs.where(dd.late_condition(3)).count() and late > 0


def test_waiting_files_share_batches_up_to_a_size(spark, data_dir, scratch, monkeypatch):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    inbox = f"{scratch}/inbox"
    _stage(i.t.sales_raw, inbox, "received_at", 3)
    results, batches = [], []
    for name, size in (("together", dd.BATCH_BYTES), ("single", 1)):
        monkeypatch.setattr(dd, "BATCH_BYTES", size)
        out = f"{scratch}/{name}"
        dd.run_daily_demand_stream(spark, inbox, i.t.sku_aliases, i.t.holidays, out, f"{scratch}/{name}_ckpt")
        results.append(sorted(map(tuple, dd.daily_demand_result(spark, out).collect())))
        batches.append(spark.read.parquet(f"{out}/partials").select("batch_id").distinct().count())
    assert batches == [1, 3]
    assert results[0] == results[1]


def test_stock_alert_stream_matches_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    i = Inputs(spark, root)
    as_of = dt.date(2025, 12, 31)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(i.t.stock_updates, inbox, "seq", 4)
    sa.run_stock_alert_stream(spark, inbox, i.inventory, i.sales, i.primary, out, ckpt, as_of)
    got = sa.final_alerts(spark, out)
    updated = inv.apply_stock_updates(i.inventory, i.t.stock_updates, as_of).drop("updated_count")
    twin = inv.stock_alerts(inv.reorder_recommendations(updated, i.sales, i.primary))
    assert got.exceptAll(twin).count() == 0 and twin.exceptAll(got).count() == 0
    batches = sa.alert_history(spark, out).select("batch_id").distinct().count()
    assert batches >= 2


def test_stock_alert_batches_store_only_what_changed(spark, data_dir, scratch, monkeypatch):
    """Restarts and summaries between batches change nothing, and no batch stores a SKU that it didn't change."""
    monkeypatch.setattr(sa, "SUMMARY_EVERY", 2)
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    as_of = dt.date(2025, 12, 31)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    updates = i.t.stock_updates
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    _stage(updates.where(F.col("seq") <= cut), inbox, "seq", 3)
    sa.run_stock_alert_stream(spark, inbox, i.inventory, i.sales, i.primary, out, ckpt, as_of)
    updates.where(F.col("seq") > cut).repartitionByRange(3, "seq").write.mode("append").parquet(inbox)
    for _ in range(2):
        sa.run_stock_alert_stream(spark, inbox, i.inventory, i.sales, i.primary, out, ckpt, as_of)
    updated = inv.apply_stock_updates(i.inventory, updates, as_of).drop("updated_count")
    twin = inv.stock_alerts(inv.reorder_recommendations(updated, i.sales, i.primary))
    got = sa.final_alerts(spark, out)
    assert got.exceptAll(twin).count() == 0 and twin.exceptAll(got).count() == 0
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.where("new_stock is null").count() == 0
    assert changes.count() <= updates.where("new_stock is not null").count()
