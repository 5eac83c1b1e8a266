"""How long each SKU was out of stock, from every stock reading over time.

A SKU may have very many readings, so none of its series is sorted as a whole: readings
are ordered within a day, and days are linked through one row per SKU and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from replenix.functions.calendar import epoch_instant

DAY = 86_400_000_000  # microseconds
HOUR = DAY / 24


def stock_readings(counts: DataFrame, updates: DataFrame, end: dt.date) -> DataFrame:
    """One stock level per SKU and instant (``at``, microseconds since 1970) before ``end``, midnight UTC.

    At one instant an update beats a count. Among updates the highest ``seq`` wins,
    among counts the largest stock. ``counted`` tells whether a count was among them.
    """
    rows = counts.select("sku_id", F.col("loaded_at").alias("time"), F.lit(False).alias("updated"), F.lit(None).cast("long").alias("seq"),
                         F.col("current_stock").cast("double").alias("stock"))
    rows = rows.unionByName(updates.select("sku_id", F.col("updated_at").alias("time"), F.lit(True).alias("updated"), F.col("seq").cast("long").alias("seq"),
                                           F.col("new_stock").cast("double").alias("stock")))
    valid = rows.where(F.col("sku_id").isNotNull() & F.col("stock").isNotNull() & (F.col("time") < epoch_instant(F.lit(end))))
    return valid.groupBy("sku_id", F.unix_micros("time").alias("at")).agg(
        F.max_by("stock", F.struct("updated", "seq", "stock")).alias("stock"), F.bool_or(~F.col("updated")).alias("counted"))


def _with_previous(rows: DataFrame) -> DataFrame:
    """Add ``before``, the ``at`` and ``stock`` of the SKU's previous row; NULL for its first."""
    rows = rows.withColumn("_day", F.floor(F.col("at") / DAY))
    row = F.struct("at", "stock")
    last = rows.groupBy("sku_id", "_day").agg(F.max_by(row, "at").alias("_last"))
    links = last.select("sku_id", "_day", F.lag("_last").over(Window.partitionBy("sku_id").orderBy("_day")).alias("_earlier"))
    same_day = F.lag(row).over(Window.partitionBy("sku_id", "_day").orderBy("at"))
    return (rows.withColumn("_same_day", same_day).join(links, ["sku_id", "_day"])
                .withColumn("before", F.coalesce("_same_day", "_earlier")).drop("_day", "_same_day", "_earlier"))


def stock_availability(counts: DataFrame, updates: DataFrame, end: dt.date) -> DataFrame:
    """Per counted SKU: hours known, hours and spells without stock, and the mean stock, from its first reading to ``end``.

    Each reading holds until the next one. Stock below 0 counts as 0 in the mean.
    """
    readings = stock_readings(counts, updates, end)
    # A closing row with stock ends the last level, and a spell that still lasts, at the end of the period.
    closing = readings.select("sku_id").distinct().select("sku_id", F.unix_micros(epoch_instant(F.lit(end))).alias("at"), F.lit(1.0).alias("stock"),
                                                          F.lit(False).alias("counted"))
    levels = _with_previous(readings.unionByName(closing))
    held = F.col("at") - F.col("before.at")
    totals = levels.groupBy("sku_id").agg(F.min("at").alias("_first"), F.bool_or("counted").alias("_counted"), F.sum(held).alias("_known"),
                                          F.sum(F.greatest("before.stock", F.lit(0.0)) * held).alias("_stock"))
    was_out = F.coalesce(F.col("before.stock") <= 0, F.lit(False))
    turns = levels.where((F.col("stock") <= 0) != was_out).select("sku_id", "at", "stock")
    spells = (_with_previous(turns).where("stock > 0")
              .groupBy("sku_id").agg(F.sum(held).alias("_out"), F.max(held).alias("_longest"), F.count(F.lit(1)).alias("_spells")))
    hours = lambda name: F.coalesce(name, F.lit(0)) / HOUR
    return totals.where("_counted").join(spells, "sku_id", "left").select(
        "sku_id", F.timestamp_micros("_first").alias("first_reading"), hours("_known").alias("known_hours"), hours("_out").alias("out_hours"),
        (100 * hours("_out") / hours("_known")).alias("stockout_pct"), F.coalesce("_spells", F.lit(0)).cast("int").alias("n_stockouts"),
        hours("_longest").alias("longest_out_hours"), (F.col("_stock") / F.col("_known")).alias("mean_stock"))
