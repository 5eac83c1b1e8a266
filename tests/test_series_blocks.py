"""Blocked row windows equal plain per-SKU windows, whatever the block size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window, functions as F

from replenix.operators import series


def _sales(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sku = rnd.choice(["HOT"] * 6 + ["A", "B", "C"])  # one SKU holds most lines
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 30))
        rows.append((rnd.randint(1, 50), day, sku, float(rnd.randint(-2, 9))))
    rows.append((7, dt.date(2025, 1, 3), "HOT", 1.0))  # repeated line id on the same day
    rows.append((7, dt.date(2025, 1, 3), "HOT", 1.0))
    return spark.createDataFrame(rows, "record_id long, date date, sku_id string, quantity_sold double")


def _plain(df, lags=(1, 7, 14, 30)):
    w = Window.partitionBy("sku_id").orderBy(*series.SERIES_ORDER)
    out = df
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.lag("quantity_sold", k).over(w))
    frame = w.rowsBetween(-6, 0)
    return (out.withColumn("rolling_mean", F.avg("quantity_sold").over(frame))
               .withColumn("rolling_std", F.stddev_samp("quantity_sold").over(frame)))


def _rows(df, cols):
    return sorted(tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


@pytest.mark.parametrize("block_rows", [31, 64, 1 << 20])
def test_lags_and_rolling_match_unblocked(spark, block_rows):
    df = _sales(spark)
    plain = _plain(df)
    lag_cols = ["record_id", "sku_id", "date", "quantity_sold", "lag_1", "lag_7", "lag_14", "lag_30"]
    assert _rows(series.lag_features(df, block_rows=block_rows), lag_cols) == _rows(plain, lag_cols)
    roll_cols = ["record_id", "sku_id", "date", "quantity_sold", "rolling_mean", "rolling_std"]
    assert _rows(series.rolling_stats(df, block_rows=block_rows), roll_cols) == _rows(plain, roll_cols)


def test_positions_are_a_permutation(spark):
    df = _sales(spark, seed=5)
    pos = series.series_positions(df)
    got = pos.groupBy("sku_id").agg(F.count("*").alias("n"), F.countDistinct("_pos").alias("d"),
                                    F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.first("_n").alias("nn")).collect()
    for r in got:
        assert r.n == r.d == r.nn and r.lo == 0 and r.hi == r.n - 1


def test_results_ignore_partitioning(spark):
    df = _sales(spark, seed=9)
    a = _rows(series.lag_features(df), ["record_id", "sku_id", "date", "quantity_sold", "lag_1", "lag_30"])
    b = _rows(series.lag_features(df.repartition(7)), ["record_id", "sku_id", "date", "quantity_sold", "lag_1", "lag_30"])
    assert a == b


def test_gap_filling_keeps_totals(spark):
    daily = series.daily_demand(_sales(spark, seed=11))
    dense = series.fill_date_gaps(daily)
    t1 = {r.sku_id: r.t for r in daily.groupBy("sku_id").agg(F.sum("quantity_sold").alias("t")).collect()}
    t2 = {r.sku_id: r.t for r in dense.groupBy("sku_id").agg(F.sum("quantity_sold").alias("t")).collect()}
    assert t1 == t2
    spans = dense.groupBy("sku_id").agg(F.count("*").alias("n"), F.datediff(F.max("date"), F.min("date")).alias("s")).collect()
    assert all(r.n == r.s + 1 for r in spans)


def test_gap_filling_shuffles_only_days_that_sold(spark, capsys):
    day = lambda d: dt.date(2025, 1, d)
    dense = series.fill_date_gaps(spark.createDataFrame([("A", day(1), 2.0), ("A", day(4), 3.0), ("B", day(2), 1.0)], "sku_id string, date date, quantity_sold double"))
    dense.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, dense.collect())) == [("A", day(1), 2.0, False), ("A", day(2), 0.0, True), ("A", day(3), 0.0, True), ("A", day(4), 3.0, False), ("B", day(2), 1.0, False)]
