"""Per-SKU daily series and row-ordered window features.

Skew. One SKU may carry a third of all sales lines, so no operator here puts
a whole SKU's *lines* into one task:

* Aggregates (daily sums, means, deviations) use partial aggregation, so a hot
  SKU is combined map-side before the shuffle.
* Row-ordered features (lags, rolling statistics, time since the previous
  line) first give every line its position in the SKU's series, computed from
  per-(SKU, day) counts, then evaluate the window over fixed-size *blocks* of
  positions. Each block also receives a copy of the few lines just before it
  (the halo), so frames that reach back across a block edge see the same rows
  as an unblocked window would. The shuffle key is (sku_id, block), which
  spreads a hot SKU over many tasks.
* Windows over *daily* series (one row per SKU and day) are bounded by the
  length of the calendar, not by data volume, so they partition by SKU.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Series order of sales lines within a SKU: date, then the line id, then quantity.
SERIES_ORDER = ("date", "record_id", "quantity_sold")
# Further tie-breaks (NULL first) so repeated lines that differ only in price or name
# always get the same positions, run after run.
TIEBREAK = ("price", "sku_name")
# Lines per window block; each block is sorted within one task.
BLOCK_ROWS = 1 << 20


def series_positions(df: DataFrame, key: str = "sku_id", order: Sequence[str] = SERIES_ORDER,
                     tiebreak: Sequence[str] = TIEBREAK, id_range: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_pos`` (0-based position of the line in its key's series) and ``_n`` (lines of the key).

    The first order column must be a day-grain column; the second, a growing
    line id, and the rest break ties within a day. A day of a hot key may hold
    any number of lines, so lines are ranked within ranges of ``id_range`` ids of
    a day. Offsets come from the counts of days and ranges.
    """
    day, part = order[0], "_range"
    df = df.withColumn(part, F.coalesce(F.floor(F.col(order[1]) / F.lit(id_range)), F.lit(-(1 << 62))))
    ties = list(order[1:]) + [c for c in tiebreak if c in df.columns]
    in_day = Window.partitionBy(key, day, part).orderBy(*ties)
    ranked = (df.withColumn("_rank_in_day", F.row_number().over(in_day) - 1)
                .withColumn("_n_day", F.count(F.lit(1)).over(Window.partitionBy(key, day, part))))
    # One row per (key, day) taken from the ranked rows: the same exchange feeds
    # both branches, so the fact table is scanned and shuffled once.
    counts = ranked.where(F.col("_rank_in_day") == 0).select(key, day, part, "_n_day")
    by_day = Window.partitionBy(key).orderBy(day, part)
    offsets = counts.select(
        key, day, part,
        F.coalesce(F.sum("_n_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n_day").over(Window.partitionBy(key)).alias("_n"),
    )
    return (ranked.drop("_n_day").join(offsets, [key, day, part])
                  .withColumn("_pos", F.col("_offset") + F.col("_rank_in_day"))
                  .drop("_offset", "_rank_in_day", part))


def blocked_window(df: DataFrame, columns: Callable[[Window], dict[str, Column]], key: str = "sku_id",
                   reach: int = 30, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Evaluate row-frame window columns over position blocks of each key.

    ``df`` must carry ``_pos`` (see :func:`series_positions`). ``columns``
    receives the window spec (partitioned by key and block, ordered by
    position) and returns the new columns. ``reach`` is the largest number of
    preceding rows any frame looks at; those rows are copied into the next
    block as a halo and removed again afterwards.
    """
    if reach >= block_rows:
        raise ValueError("reach must be smaller than the block size")
    pos = F.col("_pos")
    halo_cond = (pos % F.lit(block_rows)) >= F.lit(block_rows - reach)
    copies = F.when(halo_cond, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    both = (df.withColumn("_halo", F.explode(copies))
              .withColumn("_blk", F.floor(pos / F.lit(block_rows)) + F.when(F.col("_halo"), 1).otherwise(0)))
    w = Window.partitionBy(key, "_blk").orderBy("_pos")
    out = both
    for name, col in columns(w).items():
        out = out.withColumn(name, col)
    return out.where(~F.col("_halo")).drop("_halo", "_blk")


def _series(cs: DataFrame) -> DataFrame:
    return series_positions(cs.where(F.col("sku_id").isNotNull()))


def lag_columns(w: Window, lags: Sequence[int] = (1, 7, 14, 30), value: str = "quantity_sold") -> dict[str, Column]:
    return {f"lag_{k}": F.lag(value, k).over(w) for k in lags}


def lag_features(cs: DataFrame, lags: Sequence[int] = (1, 7, 14, 30), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Quantity of the line k positions earlier in the SKU's series (rows, not days)."""
    s = _series(cs)
    out = blocked_window(s, lambda w: lag_columns(w, lags), reach=max(lags), block_rows=block_rows)
    return out.select("record_id", "sku_id", "date", "quantity_sold", *[f"lag_{k}" for k in lags])


def time_since_last_sale(cs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Days since the SKU's previous line; 0 on the same day, NULL on the first line."""
    s = _series(cs)
    out = blocked_window(s, lambda w: {"days_since_last": F.datediff("date", F.lag("date", 1).over(w))},
                         reach=1, block_rows=block_rows)
    return out.select("record_id", "sku_id", "date", "days_since_last")


def rolling_columns(w: Window, n: int = 7, value: str = "quantity_sold", mean: str = "rolling_mean",
                    std: str | None = "rolling_std") -> dict[str, Column]:
    frame = w.rowsBetween(-(n - 1), 0)
    cols = {mean: F.avg(value).over(frame)}
    if std:
        cols[std] = F.stddev_samp(value).over(frame)
    return cols


def rolling_stats(cs: DataFrame, n: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trailing n-line mean and sample deviation, current line included."""
    s = _series(cs)
    out = blocked_window(s, lambda w: rolling_columns(w, n), reach=n - 1 if n > 1 else 1, block_rows=block_rows)
    return out.select("record_id", "sku_id", "date", "quantity_sold", "rolling_mean", "rolling_std")


def recent_demand(cs: DataFrame, n: int = 30) -> DataFrame:
    """Mean and deviation of each SKU's last n lines; name from its first line.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so at most n lines per SKU and map task cross the network.
    """
    s = cs.where(F.col("sku_id").isNotNull())
    last = Window.partitionBy("sku_id").orderBy(*[F.col(c).desc() for c in SERIES_ORDER])
    tail = (s.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") <= n)
             .groupBy("sku_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
                  F.avg("quantity_sold").alias("mean_demand"),
                  F.stddev_samp("quantity_sold").alias("std_demand")))
    first = s.groupBy("sku_id").agg(
        F.min_by("sku_name", F.struct(*[F.col(c) for c in (*SERIES_ORDER, *TIEBREAK) if c in s.columns])).alias("sku_name"))
    return tail.join(first, "sku_id").select("sku_id", "sku_name", "n_rows", "mean_demand", "std_demand")


def daily_demand(cs: DataFrame, by: Sequence[str] = ("sku_id",)) -> DataFrame:
    """Units per key and day over lines with a date, SKU and quantity."""
    valid = cs.where(F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("quantity_sold").isNotNull())
    return (valid.groupBy(*by, "date")
                 .agg(F.sum("quantity_sold").alias("quantity_sold"), F.count(F.lit(1)).alias("n_lines")))


def total_daily_demand(cs: DataFrame) -> DataFrame:
    """Store-wide units per day with the number of SKUs and lines."""
    valid = cs.where(F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("quantity_sold").isNotNull())
    return (valid.groupBy("date")
                 .agg(F.sum("quantity_sold").alias("quantity_sold"),
                      F.countDistinct("sku_id").alias("n_skus"),
                      F.count(F.lit(1)).alias("n_lines")))


def fill_date_gaps(daily: DataFrame, key: str = "sku_id") -> DataFrame:
    """Every day from each SKU's first to last date; added days have quantity 0.

    Each day brings the missing days after it, so only days that sold are shuffled.
    """
    following = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    days = F.sequence("date", F.greatest("date", F.date_sub(following, 1)))
    rows = daily.select(key, F.col("date").alias("_sold_on"), F.col("quantity_sold").alias("_q"), days.alias("_days"))
    rows = rows.select("*", F.explode("_days").alias("date")).withColumn("_q", F.when(F.col("date") == F.col("_sold_on"), F.col("_q")))
    return rows.select(key, "date", F.coalesce("_q", F.lit(0.0)).alias("quantity_sold"), F.col("_q").isNull().alias("filled"))


def demand_stats(cs: DataFrame) -> DataFrame:
    """Mean quantity per line, and sample deviation of daily sums (0 for one day)."""
    days = (cs.where(F.col("sku_id").isNotNull())
              .groupBy("sku_id", "date")
              .agg(F.sum("quantity_sold").alias("_q"), F.count(F.lit(1)).alias("_lines")))
    return (days.groupBy("sku_id")
                .agg(F.sum("_lines").alias("n_rows"),
                     (F.sum("_q") / F.sum("_lines")).alias("avg_daily_demand"),
                     F.count(F.lit(1)).alias("n_days"),
                     F.coalesce(F.stddev_samp("_q"), F.lit(0.0)).alias("std_dev_demand")))


def zscore_anomalies(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of each SKU-day against the SKU's mean and sample deviation."""
    stats = daily.groupBy("sku_id").agg(F.avg("quantity_sold").alias("_m"), F.stddev_samp("quantity_sold").alias("_s"))
    z = F.when(F.col("_s") != 0, (F.col("quantity_sold") - F.col("_m")) / F.col("_s"))
    return (daily.join(stats, "sku_id")
                 .select("sku_id", "date", "quantity_sold", z.alias("z"))
                 .withColumn("is_anomaly", F.coalesce(F.abs("z") > F.lit(float(threshold)), F.lit(False))))


def seasonal_indices(dense: DataFrame, period: int = 7) -> DataFrame:
    """Mean ratio to a centred moving average by position mod period (not normalised).

    1.0 for SKUs shorter than two periods and for positions without a ratio.
    """
    by_sku = Window.partitionBy("sku_id").orderBy("date")
    frame = by_sku.rowsBetween(-(period // 2), (period - 1) // 2)
    s = (dense.withColumn("_i", F.row_number().over(by_sku) - 1)
              .withColumn("_cma", F.when(F.count(F.lit(1)).over(frame) == period, F.avg("quantity_sold").over(frame)))
              .withColumn("_ratio", F.when(F.col("_cma") != 0, F.col("quantity_sold") / F.col("_cma"))))
    ratios = s.groupBy("sku_id", (F.col("_i") % period).cast("int").alias("pos")).agg(F.avg("_ratio").alias("_idx"))
    sizes = dense.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_n"))
    grid = sizes.select("sku_id", "_n", F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("pos"))
    idx = F.when(F.col("_n") < 2 * period, F.lit(1.0)).otherwise(F.coalesce("_idx", F.lit(1.0)))
    return grid.join(ratios, ["sku_id", "pos"], "left").select("sku_id", "pos", idx.alias("seasonal_index"))
