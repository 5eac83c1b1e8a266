"""The replayed reorder policy against a plain simulation, and both sources of demand put together."""

import datetime as dt
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from replenix.operators import pricing, purchasing
from replenix.plans import audits

D = dt.date


def plain_replay(demand, lead, moq, least):
    """The policy as one would write it down, in fractions and with a list of orders."""
    demand = [max(Fraction(str(d)), 0) for d in demand]
    stock, orders, lost, after = Fraction(max(moq, 0)), [], [], []
    for day, wanted in enumerate(demand):
        stock += sum(q for arrives, q in orders if arrives == day)
        lost.append(max(wanted - stock, 0))
        stock = max(stock - wanted, 0)
        after.append(stock)
        mean = sum(demand[:day + 1]) / (day + 1)
        if not [a for a, _ in orders if a > day] and stock <= mean * lead + max(3 * mean, least):
            quantity = max(moq, int(mean * (lead + 14) - stock))
            if quantity > 0:
                orders.append((day + max(1, lead), quantity))
    total = sum(demand)
    return (len(demand), total, sum(lost), 1 - sum(lost) / total if total else None, sum(x > 0 for x in lost), len(orders), sum(q for _, q in orders), sum(after) / len(after))


def test_replay_matches_a_plain_simulation():
    rng = random.Random(2)
    for _ in range(300):
        demand = [rng.choice([0, 0, 1, 3, 2.5, -1, 0.1, 20]) for _ in range(rng.randrange(1, 60))]
        terms = rng.randrange(0, 12), rng.choice([-2, 0, 1, 6, 30]), rng.choice([0, 3, 10])
        for mine, plain in zip(purchasing.replay(demand, *terms).values(), plain_replay(demand, *terms)):
            assert mine == (None if plain is None else pytest.approx(float(plain)))


def test_every_sku_with_a_policy_and_sales_is_replayed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = audits.simulate_reorder_policy(spark, root).collect()
    assert rows and len({r["sku_id"] for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r["lost_units"] <= r["demand_units"] and r["mean_stock"] >= 0 and r["stockout_days"] <= r["n_days"]


def test_histories_reach_python_as_arrays_of_numbers(spark):
    series = spark.sql("SELECT 'A' AS sku_id, 4 AS n, array(named_struct('t', 1, 'q', 2.5D), named_struct('t', 4, 'q', 1D)) AS days")
    found = purchasing.histories(series)
    assert [found.schema[c].dataType.elementType.simpleString() for c in ("at", "units")] == ["int", "double"]
    assert tuple(found.first()) == ("A", 4, [0, 3], [2.5, 1.0])


def test_prices_in_local_currency_are_converted(spark):
    sales = spark.createDataFrame([("A", D(2025, 1, 5), p) for p in (2.0, 1.0, 4.0, 4.1, 60.0, 0.0)] + [("A", D(2025, 2, 5), 60.0), ("X", D(2025, 1, 5), 3.0), ("X", D(2025, 1, 5), 5.0), (None, D(2025, 1, 5), 2.0)],
                                  "sku_id string, date date, price double")
    products = spark.createDataFrame([("A", 2.0)], "sku_id string, base_price double")
    rates = spark.createDataFrame([("2025-01", 30.0)], "period string, exchange_rate double")
    found = [(r["sku_id"], r["price"], r["reference_price"], r["status"], r["repaired_price"]) for r in pricing.repair_prices(sales, products, rates).collect()]
    assert sorted(found, key=str) == sorted([
        ("A", 2.0, 2.0, "kept", 2.0), ("A", 1.0, 2.0, "kept", 1.0), ("A", 4.0, 2.0, "kept", 4.0), ("A", 4.1, 2.0, "unresolved", None), ("A", 60.0, 2.0, "converted", 2.0),
        ("A", 0.0, 2.0, "missing", None), ("A", 60.0, 2.0, "unresolved", None), ("X", 3.0, 4.0, "kept", 3.0), ("X", 5.0, 4.0, "kept", 5.0), (None, 2.0, None, "unresolved", None)], key=str)


@pytest.mark.parametrize("broadcast_skus", [100, 0])
def test_sales_are_not_sorted_to_find_their_reference_prices(spark, monkeypatch, capsys, broadcast_skus):
    monkeypatch.setattr(pricing, "BROADCAST_SKUS", broadcast_skus, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        sales = spark.createDataFrame([("A", D(2025, 1, 5), 3.0), ("X", D(2025, 1, 5), 3.0), ("X", D(2025, 1, 6), 5.0), (None, D(2025, 1, 5), 2.0)], "sku_id string, date date, price double")
        products = spark.createDataFrame([("A", 2.0)], "sku_id string, base_price double")
        repaired = pricing.repair_prices(sales, products, spark.createDataFrame([("2025-01", 30.0)], "period string, exchange_rate double"))
        repaired.explain()
        assert "SortMergeJoin [sku_id" not in capsys.readouterr().out
        assert sorted((r["sku_id"] or "", r["price"], r["reference_price"]) for r in repaired.collect()) == [("", 2.0, None), ("A", 3.0, 2.0), ("X", 3.0, 4.0), ("X", 5.0, 4.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_promotions_are_compared_within_their_month(spark):
    row = lambda month, promoted, units, price=2.0: ("A", D(2025, month, 3), promoted, float(units), price)
    lines = spark.createDataFrame([row(1, True, 6), row(1, True, 4), row(1, False, 2), row(1, False, 4), row(2, True, 99), row(3, False, 99), row(1, None, 50), row(1, True, 50, None)],
                                  "sku_id string, date date, promotion_flag boolean, quantity_sold double, repaired_price double")
    found, = pricing.promotion_impact(lines).collect()
    assert tuple(found) == ("A", 2, 10.0, 6.0, pytest.approx(100 * (10 / 6 - 1)), 20.0, 12.0, pytest.approx(100 * (20 / 12 - 1)))


def test_till_lines_and_uploads_are_put_together(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    found = audits.consolidate_demand(spark, root, out=f"{scratch}/out")
    first = {tuple(r) for r in found.collect()}
    sums = found.agg(F.sum("n_till_lines"), F.sum("n_upload_records"), F.sum("total_units"), F.sum("till_units"), F.sum("upload_units")).first()
    usable = audits.scan_uploads(spark, root).where("date is not null and sku_id is not null and quantity_sold is not null")
    assert sums[1] == usable.count() and sums[4] == usable.agg(F.sum("quantity_sold")).first()[0] and sums[2] == pytest.approx(sums[3] + sums[4])
    lines = spark.read.parquet(f"{root}/sales_raw.parquet")
    unusable = {r["source"]: r["count"] for r in spark.read.parquet(f"{scratch}/out/unusable").groupBy("source").count().collect()}
    assert sums[0] + unusable["till"] == lines.select("record_id").distinct().count()
    assert sums[1] + unusable["upload"] == audits.scan_uploads(spark, root).count()
    assert {tuple(r) for r in audits.consolidate_demand(spark, root, out=f"{scratch}/out").collect()} == first
