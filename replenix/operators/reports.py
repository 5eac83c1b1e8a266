"""Dashboard figures and reports over sales, inventory and recommendations.

Each report is a single aggregate (partial, then final) over its input.
One-row reports are built from global aggregates joined on a constant key,
never a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from replenix.functions import digests, rules


def available_skus(sales: DataFrame) -> DataFrame:
    """Distinct (sku_id, sku_name) pairs of cleaned sales."""
    return sales.where(F.col("sku_id").isNotNull()).select("sku_id", "sku_name").distinct()


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side through a constant join key.

    Every side holds exactly one row (a global aggregate), so this is a
    1 x 1 product that Spark plans as a broadcast; it lets the aggregates
    share exchanges over a common input, which separate scalar subqueries
    would recompute.
    """
    out = frames[0].withColumn("_k", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_k", F.lit(1)), "_k")
    return out.drop("_k")


def dashboard_kpis(sales: DataFrame, inventory: DataFrame, recs: DataFrame, alerts: DataFrame,
                   unit_cost: float = rules.UNIT_COST) -> DataFrame:
    """Units sold, stock value, alert count, SKU count and reorders needed; zeros on empty input."""
    s = sales.agg(F.coalesce(F.sum("quantity_sold"), F.lit(0.0)).alias("total_units"))
    inv = inventory.agg(
        F.round(F.coalesce(F.sum(F.coalesce("current_stock", F.lit(0.0))), F.lit(0.0)) * F.lit(float(unit_cost)), 2).alias("inventory_value"),
        F.count(F.lit(1)).alias("total_skus"))
    a = alerts.agg(F.count(F.lit(1)).alias("alert_count"))
    r = recs.agg(F.count_if(F.col("reorder_needed")).alias("reorders_needed"))
    return _one_row(s, inv, a, r).select("total_units", "inventory_value", "alert_count", "total_skus", "reorders_needed")


def inventory_summary(inventory: DataFrame, recs: DataFrame, unit_cost: float = rules.UNIT_COST,
                      critical_days: int = 3) -> DataFrame:
    inv = inventory.agg(F.count(F.lit(1)).alias("total_items"),
                        (F.coalesce(F.sum(F.coalesce("current_stock", F.lit(0.0))), F.lit(0.0)) * F.lit(float(unit_cost))).alias("total_value"))
    r = recs.agg(F.count_if(F.col("reorder_needed")).alias("items_needing_reorder"),
                 F.count_if(F.col("days_of_supply") <= critical_days).alias("critical_items"))
    return _one_row(inv, r)


def stock_by_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """SKU count and total stock per non-NULL product category."""
    cats = products.groupBy("sku_id").agg(F.first("category", ignorenulls=True).alias("category"))
    j = inventory.select("sku_id", "current_stock").join(cats, "sku_id").where(F.col("category").isNotNull())
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("item_count"),
                                     F.coalesce(F.sum("current_stock"), F.lit(0.0)).alias("total_stock"))


def reorder_overview(recs: DataFrame, critical_days: int = 10) -> DataFrame:
    return recs.agg(F.count_if(F.col("reorder_needed")).alias("n_reorder"),
                    F.count_if(~F.col("reorder_needed")).alias("n_ok"),
                    F.coalesce(F.sum("reorder_quantity"), F.lit(0)).cast("long").alias("total_reorder_quantity"),
                    F.avg("current_stock").alias("mean_stock"),
                    F.count_if(F.col("days_of_supply") <= critical_days).alias("critical_items"))


def reorder_by_supplier(recs: DataFrame) -> DataFrame:
    return (recs.where(F.col("reorder_needed")).groupBy("supplier_name")
                .agg(F.sum("reorder_quantity").cast("long").alias("total_reorder_quantity"),
                     F.count(F.lit(1)).alias("n_skus")))


def supply_histogram(recs: DataFrame, bins: int = 20, column: str = "days_of_supply") -> DataFrame:
    """Equal-width bins from the minimum to the maximum; empty bins included.

    The maximum goes to the last bin and a zero-width range puts every row in
    bin 1. Bin edges come from one global min/max row.
    """
    x = F.col(column).cast("double")
    rng = recs.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    j = recs.select(x.alias("_x"), F.lit(1).alias("_k")).join(rng.withColumn("_k", F.lit(1)), "_k")
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / width * bins) + 1, F.lit(bins)))
    counts = j.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = F.col("_hi") - F.col("_lo")
    return (grid.join(counts, "bin", "left")
                .select(F.col("bin").cast("int").alias("bin"),
                        (F.col("_lo") + (F.col("bin") - 1) * w / bins).alias("bin_low"),
                        (F.col("_lo") + F.col("bin") * w / bins).alias("bin_high"),
                        F.coalesce("_n", F.lit(0)).cast("long").alias("n_skus")))


def profile_table(df: DataFrame) -> DataFrame:
    """Row count, missing and blank values, distinct values per column, and duplicate rows.

    NULL and blank counts come from one pass. Each column's distinct count is
    its own grouped aggregate over that one column: several exact distinct
    counts in a single aggregate would make Spark copy every row once per
    column. Duplicate rows come from one aggregate over digests of whole rows.
    """
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append((F.count_if(F.trim(F.col(c)) == "") if c in text else F.lit(0).cast("long")).alias(f"blank__{c}"))
    frames = [df.agg(*aggs), df.select(F.struct(*digests.row_digest(df.columns)).alias("_row")).distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))]
    for c in df.columns:
        frames.append(df.select(c).where(F.col(c).isNotNull()).groupBy(c).count()
                        .agg(F.count(F.lit(1)).alias(f"distinct__{c}")))
    j = _one_row(*frames)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null"),
                                 F.col(f"blank__{c}").cast("long").alias("n_blank"),
                                 F.col(f"distinct__{c}").alias("n_distinct")) for c in df.columns])
    return (j.select("_rows", "_distinct_rows", F.explode(entries).alias("e"))
             .select(F.col("e.column_name").alias("column_name"), F.col("_rows").alias("n_rows"),
                     F.lit(len(df.columns)).alias("n_columns"), F.col("e.n_null").alias("n_null"),
                     F.col("e.n_blank").alias("n_blank"), F.col("e.n_distinct").alias("n_distinct"),
                     (F.col("_rows") - F.col("_distinct_rows")).alias("n_duplicate_rows")))


def sales_summary(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per SKU units and revenue in [start, end] and unit growth against the prior equal period."""
    days = (end - start).days + 1
    prior_start = start - dt.timedelta(days=days)
    d = F.col("date")
    cur = d.between(F.lit(start), F.lit(end))
    prior = d.between(F.lit(prior_start), F.lit(start - dt.timedelta(days=1)))
    q = F.col("quantity_sold")
    rev = q * F.col("price")
    s = sales.where(F.col("sku_id").isNotNull() & (cur | prior))
    agg = s.groupBy("sku_id").agg(
        F.coalesce(F.sum(F.when(cur, q)), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.when(cur, rev)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(prior, q)), F.lit(0.0)).alias("prior_units"))
    growth = F.when(F.col("prior_units") != 0, (F.col("units") - F.col("prior_units")) / F.col("prior_units") * 100)
    return agg.withColumn("growth_pct", growth)


def sales_trend(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Units and revenue per bucket: daily up to 31 days, weeks ending Sunday up to 365, else months."""
    span = (end - start).days
    d = F.col("date")
    if span <= 31:
        label = d
    elif span <= 365:
        label = F.date_add(d, 6 - F.weekday(d))
    else:
        label = F.last_day(d)
    label = F.least(label, F.lit(end))
    s = sales.where(d.between(F.lit(start), F.lit(end)))
    q = F.col("quantity_sold")
    return s.groupBy(label.alias("bucket_end")).agg(
        F.sum(q).alias("units"), F.coalesce(F.sum(q * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("n_rows"))


def inventory_kpis(recs: DataFrame, sales: DataFrame, daily: DataFrame, unit_cost: float = rules.UNIT_COST,
                   overstock_days: int = 30) -> DataFrame:
    """Per SKU: turnover (revenue / stock value), demand variability and stock status."""
    rev = (sales.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
                .agg(F.sum(F.col("quantity_sold") * F.col("price")).alias("_rev")))
    var = daily.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_days"), F.stddev_samp("quantity_sold").alias("_sd"),
                                      F.avg("quantity_sold").alias("_mean"))
    j = recs.join(rev, "sku_id", "left").join(var, "sku_id", "left")
    value = F.col("current_stock") * F.lit(float(unit_cost))
    cv = F.when((F.col("_days") >= 2) & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean"))
    status = (F.when(F.col("current_stock") <= F.col("safety_stock"), F.lit("Low Stock"))
               .when(F.col("days_of_supply") > overstock_days, F.lit("Overstock"))
               .otherwise(F.lit("Normal")))
    return j.select("sku_id", F.coalesce("_rev", F.lit(0.0)).alias("revenue"), value.alias("inventory_value"),
                    F.when(value != 0, F.coalesce("_rev", F.lit(0.0)) / value).alias("turnover"),
                    cv.alias("demand_cv"), status.alias("status"))


def inventory_status_overview(kpis: DataFrame, recs: DataFrame) -> DataFrame:
    """Status counts with their share of SKUs, and the share of SKUs holding no stock."""
    tot = recs.agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("current_stock") == 0).alias("_zero"))
    counts = kpis.groupBy("status").agg(F.count(F.lit(1)).alias("n_skus"))
    j = counts.withColumn("_k", F.lit(1)).join(tot.withColumn("_k", F.lit(1)), "_k")
    return j.select("status", "n_skus", F.try_divide(F.col("n_skus"), F.col("_all")).alias("share_of_skus"),
                    F.try_divide(F.col("_zero"), F.col("_all")).alias("zero_stock_share"))


def filter_recommendations(recs: DataFrame, only_needed: bool = True, supplier: str | None = None,
                           min_days: int = 0) -> DataFrame:
    """Report view of recommendations with optional ANDed filters."""
    out = recs
    if only_needed:
        out = out.where(F.col("reorder_needed"))
    if supplier is not None:
        out = out.where(F.col("supplier_name") == supplier)
    if min_days > 0:
        out = out.where(F.col("days_of_supply") >= min_days)
    return out.select("sku_id", "sku_name", "current_stock", "avg_daily_demand", "safety_stock", "reorder_point",
                      "reorder_quantity", "days_of_supply", "supplier_name", "reorder_needed")


def supplier_lead_time_drift(deliveries: DataFrame) -> DataFrame:
    """Mean days from order to receipt per supplier and month of receipt, beside the calendar month just before.

    Only received lines count, each delivery_id once. A month after one
    without receipts has no change. Positive changes are slower deliveries.
    """
    received = deliveries.where(F.col("received_date").isNotNull()).dropDuplicates(["delivery_id"])
    months = (received.groupBy("supplier_id", F.trunc("received_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_received"), F.avg(F.datediff("received_date", "order_date")).alias("mean_lead_days")))
    before = Window.partitionBy("supplier_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return (months.withColumn("prev_mean_lead_days", F.when(follows, F.lag("mean_lead_days").over(before)))
            .withColumn("change_days", F.col("mean_lead_days") - F.col("prev_mean_lead_days")))


def supplier_scorecard(deliveries: DataFrame) -> DataFrame:
    """Per supplier: on-time %, fill rate %, quality issues, mean lead days, price variability."""
    lines = deliveries.dropDuplicates(["delivery_id"])
    got = F.col("received_date").isNotNull()
    agg = lines.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(got).alias("n_received"),
        F.count_if(got & (F.col("received_date") <= F.col("promised_date"))).alias("_on_time"),
        F.count_if(F.coalesce(F.col("received_qty") >= F.col("ordered_qty"), F.lit(False))).alias("_full"),
        F.count_if(F.col("quality_issue") == F.lit(True)).alias("quality_issues"),
        F.avg(F.when(got, F.datediff("received_date", "order_date"))).alias("mean_lead_days"),
        F.count("unit_price").alias("_n_price"), F.stddev_samp("unit_price").alias("_sd"),
        F.avg("unit_price").alias("_mean"))
    return agg.select(
        "supplier_id", "n_lines", "n_received",
        F.when(F.col("n_received") > 0, F.col("_on_time") * 100.0 / F.col("n_received")).alias("on_time_pct"),
        (F.col("_full") * 100.0 / F.col("n_lines")).alias("fill_rate_pct"),
        "quality_issues", F.col("mean_lead_days").cast("double").alias("mean_lead_days"),
        F.when((F.col("_n_price") >= 2) & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean")).alias("price_cv"))
