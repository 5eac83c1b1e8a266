"""Inventory planning: suppliers, safety stock, reorder policies, alerts and orders.

Every table here has one row per SKU (or per supplier) except the sales
input, which is always reduced by a partial aggregate before it is joined.
"""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import DataFrame, Window, functions as F

from replenix.functions import calendar, parsing, rules


def normalize_inventory_dates(inventory: DataFrame) -> DataFrame:
    """Parse expiry and restock text (ISO, else month first); failures stay NULL.

    ``expiry_valid`` / ``restock_valid`` are false where non-empty text failed.
    """
    out = inventory
    for c, flag in (("expiry_date", "expiry_valid"), ("last_restock_date", "restock_valid")):
        raw = F.col(c)
        parsed = parsing.parse_date(raw, parsing.INVENTORY_DATE_FORMATS)
        out = (out.withColumn(flag, ~(raw.isNotNull() & (F.trim(raw) != "") & parsed.isNull()))
                  .withColumn(c, parsed))
    return out


def current_inventory(loads: DataFrame) -> DataFrame:
    """Latest load per SKU (ties: larger stock, NULL lowest, then greater name), dates parsed.

    A single partial aggregate (``max_by`` over an ordering struct) keeps the
    result independent of load order and safe for a hot SKU.
    """
    parsed = normalize_inventory_dates(loads)
    cols = [c for c in loads.columns if c != "sku_id"]
    rank = F.struct(F.col("loaded_at"), F.col("current_stock"), F.col("sku_name"))
    best = (parsed.groupBy("sku_id")
                  .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row")))
    return best.select("sku_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def primary_suppliers(mapping: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One primary supplier per SKU: the lowest supplier_id flagged primary (NULL is not).

    Lead time and MOQ are parsed from text (plain numbers truncated, anything
    else 1); a supplier registered twice uses its smallest values and name.
    """
    prim = (mapping.where(F.col("is_primary_supplier") == F.lit(True))
                   .groupBy("sku_id")
                   .agg(F.min("supplier_id").alias("supplier_id"),
                        F.min_by("supplier_name", "supplier_id").alias("_map_name")))
    sup = (suppliers.groupBy(F.col("supplier_id").alias("_sid"))
                    .agg(F.min(parsing.parse_int_text(F.col("lead_time_days"), 1)).alias("_lead"),
                         F.min(parsing.parse_int_text(F.col("min_order_qty"), 1)).alias("_moq"),
                         F.min("name").alias("_name")))
    j = prim.join(sup, prim["supplier_id"] == sup["_sid"], "left")
    found = F.col("_sid").isNotNull()
    return j.select(
        "sku_id", "supplier_id",
        F.when(found, F.col("_name")).otherwise(F.col("_map_name")).alias("supplier_name"),
        found.alias("supplier_found"),
        F.when(found, F.col("_lead")).otherwise(F.lit(1)).cast("int").alias("lead_time_days"),
        F.when(found, F.col("_moq")).otherwise(F.lit(1)).cast("int").alias("min_order_qty"),
    )


REC_COLUMNS = ("sku_id", "sku_name", "current_stock", "avg_daily_demand", "safety_stock", "reorder_point",
               "reorder_needed", "reorder_quantity", "days_of_supply", "supplier_name", "lead_time_days",
               "min_order_qty")


def line_demand(sales: DataFrame) -> DataFrame:
    """Mean quantity per sales line for each SKU (the policy's average demand)."""
    return (sales.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
                 .agg(F.avg("quantity_sold").alias("avg_line_demand")))


def reorder_recommendations(inventory: DataFrame, sales: DataFrame | None, primary: DataFrame,
                            default_avg: float = rules.DEFAULT_AVG_DEMAND,
                            cover_days: int = rules.COVER_DAYS, demand: DataFrame | None = None) -> DataFrame:
    """Rule-of-thumb reorder policy over every current inventory SKU.

    avg = mean quantity per sales line (``default_avg`` without sales);
    safety = max(3 avg, min_stock_level or 10); point = avg * L + safety;
    reorder when stock <= point, for max(MOQ, trunc(avg (L + 14) - stock)).
    SKUs without a usable primary supplier use their own lead time (or 7),
    MOQ 50 and ``Unknown Supplier``. ``demand`` (from :func:`line_demand`)
    replaces ``sales`` when the averages are already computed.
    """
    demand = line_demand(sales) if demand is None else demand
    avg = demand.select("sku_id", F.col("avg_line_demand").alias("_avg"))
    p = (primary.where(F.col("supplier_found"))
                .select("sku_id", F.col("supplier_name").alias("_sname"),
                        F.col("lead_time_days").alias("_plead"), F.col("min_order_qty").alias("_pmoq")))
    j = inventory.join(avg, "sku_id", "left").join(p, "sku_id", "left")
    found = F.col("_sname").isNotNull() | F.col("_plead").isNotNull()
    stock = F.coalesce(F.col("current_stock"), F.lit(0.0))
    a = F.coalesce(F.col("_avg"), F.lit(float(default_avg)))
    lead = F.when(found, F.col("_plead")).otherwise(F.coalesce(F.col("supplier_lead_time"), F.lit(rules.DEFAULT_LEAD_TIME)))
    moq = F.when(found, F.col("_pmoq")).otherwise(F.lit(rules.DEFAULT_MOQ))
    name = F.when(found, F.col("_sname")).otherwise(F.lit(rules.UNKNOWN_SUPPLIER))
    j = (j.withColumn("_stock", stock).withColumn("_a", a)
          .withColumn("lead_time_days", lead.cast("int")).withColumn("min_order_qty", moq.cast("int"))
          .withColumn("supplier_name", name))
    safety = F.greatest(F.col("_a") * 3, F.coalesce(F.col("min_stock_level"), F.lit(rules.DEFAULT_MIN_STOCK)).cast("double"))
    j = j.withColumn("_safety", safety).withColumn("_point", F.col("_a") * F.col("lead_time_days") + F.col("_safety"))
    needed = F.col("_stock") <= F.col("_point")
    qty = F.when(needed, F.greatest(F.col("min_order_qty").cast("long"),
                                    parsing.trunc_long(F.col("_a") * (F.col("lead_time_days") + cover_days) - F.col("_stock"))))
    days = F.when(F.col("_a") <= 0, F.lit(999)).otherwise(parsing.trunc_long(F.try_divide(F.col("_stock"), F.col("_a"))))
    return j.select(
        "sku_id", "sku_name", F.col("_stock").alias("current_stock"),
        F.round(F.col("_a"), 2).alias("avg_daily_demand"),
        parsing.trunc_long(F.col("_safety")).alias("safety_stock"),
        parsing.trunc_long(F.col("_point")).alias("reorder_point"),
        needed.alias("reorder_needed"),
        F.coalesce(qty, F.lit(0)).cast("long").alias("reorder_quantity"),
        days.cast("long").alias("days_of_supply"),
        "supplier_name", "lead_time_days", "min_order_qty",
    )


ALERT_COLUMNS = ("sku_id", "sku_name", "alert_type", "severity", "current_stock", "safety_stock",
                 "days_of_supply", "message")


def stock_alerts(recs: DataFrame) -> DataFrame:
    """Tier each SKU's stock position; first matching tier wins, no tier gives no row."""
    stock, safety = F.col("current_stock"), F.col("safety_stock")
    tier = (F.when(stock <= 0, F.array(F.lit("Critical"), F.lit("high"), F.lit("Out of stock - immediate reorder required")))
             .when(stock <= safety / 2, F.array(F.lit("Critical"), F.lit("high"), F.lit("Critically low stock - reorder urgently")))
             .when(stock <= safety, F.array(F.lit("Low Stock"), F.lit("medium"), F.lit("Stock below safety level")))
             .when(F.col("reorder_needed"), F.array(F.lit("Reorder Point"), F.lit("low"), F.lit("Reorder point reached"))))
    return (recs.withColumn("_tier", tier).where(F.col("_tier").isNotNull())
                .select("sku_id", "sku_name", F.col("_tier")[0].alias("alert_type"), F.col("_tier")[1].alias("severity"),
                        "current_stock", "safety_stock", "days_of_supply", F.col("_tier")[2].alias("message")))


SEVERITY_RANK = {"high": 1, "medium": 2, "low": 3}


def top_alerts(alerts: DataFrame, k: int = 3) -> DataFrame:
    """The k most urgent alerts: severity high, medium, low, then sku_id."""
    sev = F.lit(len(SEVERITY_RANK) + 1)
    for name, r in SEVERITY_RANK.items():
        sev = F.when(F.col("severity") == name, F.lit(r)).otherwise(sev)
    w = Window.orderBy(sev, F.col("sku_id"))
    # A global top-k: Spark plans this as a per-partition limit then a final k-row merge.
    top = alerts.withColumn("_sev", sev).orderBy("_sev", "sku_id").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku_id", "alert_type", "severity")


def purchase_orders(recs: DataFrame, as_of: dt.date, unit_cost: float = rules.UNIT_COST,
                    sku_ids=None) -> DataFrame:
    """One order per supplier for the selected SKUs (default: those needing a reorder).

    Lines are nested as an array sorted by sku_id. Zero-quantity lines stay.
    An explicitly empty ``sku_ids`` list is an error.
    """
    if sku_ids is not None and len(list(sku_ids)) == 0:
        raise ValueError("no SKUs selected for purchase orders")
    sel = recs.where(F.col("reorder_needed")) if sku_ids is None else recs.where(F.col("sku_id").isin(*sku_ids))
    line = F.struct(F.col("sku_id"), F.col("sku_name"), F.col("reorder_quantity").cast("long").alias("quantity"),
                    F.lit(float(unit_cost)).alias("estimated_unit_cost"),
                    (F.col("reorder_quantity") * F.lit(float(unit_cost))).alias("estimated_total"))
    return (sel.groupBy("supplier_name")
               .agg(F.sort_array(F.collect_list(line)).alias("items"),
                    F.count(F.lit(1)).alias("n_lines"),
                    F.sum("reorder_quantity").cast("long").alias("total_items"))
               .select("supplier_name", F.lit(as_of).alias("order_date"), "items", "n_lines", "total_items",
                       (F.col("total_items") * F.lit(float(unit_cost))).alias("estimated_total")))


def z_score(service_level: float) -> float:
    """Normal quantile of a service level (a literal, folded by Catalyst)."""
    if not 0 < service_level < 1:
        raise ValueError("service level must lie strictly between 0 and 1")
    return statistics.NormalDist().inv_cdf(service_level)


def safety_stock(stats: DataFrame, primary: DataFrame, service_level: float = 0.95) -> DataFrame:
    """ceil(max(0, z sqrt(L) sigma)) per SKU; L = max(1, primary lead time), 1 without one."""
    z = z_score(service_level)
    j = stats.join(primary.select("sku_id", F.col("lead_time_days").alias("_lead")), "sku_id", "left")
    lead = F.greatest(F.lit(1), F.coalesce(F.col("_lead"), F.lit(1)))
    ss = F.ceil(F.greatest(F.lit(0.0), F.lit(z) * F.sqrt(lead.cast("double")) * F.col("std_dev_demand")))
    return j.select("sku_id", "std_dev_demand", lead.cast("int").alias("lead_time_days"),
                    ss.cast("long").alias("safety_stock"))


def horizon_demand(forecast: DataFrame, days: DataFrame, days_col: str = "n_days", value: str = "yhat") -> DataFrame:
    """Sum of the first n forecast rows per SKU (by date); partial sums for short forecasts.

    ``days`` maps sku_id to n. Forecasts hold a bounded horizon per SKU, so the
    window is small.
    """
    w = Window.partitionBy("sku_id").orderBy("date")
    f = forecast.withColumn("_rn", F.row_number().over(w)).join(days.select("sku_id", days_col), "sku_id")
    return (f.groupBy("sku_id", days_col)
             .agg(F.sum(F.when(F.col("_rn") <= F.col(days_col), F.col(value)).otherwise(F.lit(0.0))).alias("demand")))


def lead_time_days(forecast: DataFrame, primary: DataFrame, default: int = rules.DEFAULT_LEAD_TIME) -> DataFrame:
    skus = forecast.select("sku_id").distinct()
    return (skus.join(primary.select("sku_id", "lead_time_days"), "sku_id", "left")
                .select("sku_id", F.coalesce("lead_time_days", F.lit(default)).cast("int").alias("n_days")))


PLAN_COLUMNS = ("sku_id", "current_stock", "avg_daily_demand", "safety_stock", "lead_time_days", "forecast_demand",
                "reorder_point", "reorder_needed", "reorder_quantity", "supplier_name")


def reorder_plan(inventory: DataFrame, stats: DataFrame, safety: DataFrame, primary: DataFrame,
                 forecast: DataFrame) -> DataFrame:
    """Forecast-driven policy for current SKUs with sales and a primary supplier.

    point = trunc(max(0, avg L + safety)); reorder when stock <= point, for
    max(MOQ, ceil(D + safety - stock), 0) where D is forecast demand over the
    first L days (0 without a forecast).
    """
    p = primary.select("sku_id", "supplier_name", "lead_time_days", "min_order_qty")
    base = (inventory.select("sku_id", "current_stock")
                     .join(stats.select("sku_id", "avg_daily_demand"), "sku_id")
                     .join(p, "sku_id")
                     .join(safety.select("sku_id", "safety_stock"), "sku_id"))
    demand = horizon_demand(forecast, base.select("sku_id", F.col("lead_time_days").alias("n_days")))
    j = base.join(demand.select("sku_id", F.col("demand").alias("_d")), "sku_id", "left")
    stock = F.coalesce(F.col("current_stock"), F.lit(0.0))
    d = F.coalesce(F.col("_d"), F.lit(0.0))
    point = parsing.trunc_long(F.greatest(F.lit(0.0), F.col("avg_daily_demand") * F.col("lead_time_days") + F.col("safety_stock")))
    j = j.withColumn("_stock", stock).withColumn("forecast_demand", d).withColumn("reorder_point", point)
    needed = F.col("_stock") <= F.col("reorder_point")
    qty = F.when(needed, F.greatest(F.col("min_order_qty").cast("long"),
                                    F.ceil(F.col("forecast_demand") + F.col("safety_stock") - F.col("_stock")),
                                    F.lit(0).cast("long"))).otherwise(F.lit(0))
    return j.select("sku_id", F.col("_stock").alias("current_stock"), "avg_daily_demand", "safety_stock",
                    "lead_time_days", "forecast_demand", "reorder_point", needed.alias("reorder_needed"),
                    qty.cast("long").alias("reorder_quantity"), "supplier_name")


def stockout_alerts(inventory: DataFrame, forecast: DataFrame, as_of: dt.date, days: int = 3,
                    bound: str = "yhat_lower") -> DataFrame:
    """Low Stock where current stock is strictly below the next ``days`` forecast bound sum."""
    if bound not in ("yhat", "yhat_lower", "yhat_upper"):
        raise ValueError(f"unknown bound {bound!r}")
    w = Window.partitionBy("sku_id").orderBy("date")
    threshold = (forecast.withColumn("_rn", F.row_number().over(w))
                         .groupBy("sku_id")
                         .agg(F.sum(F.when(F.col("_rn") <= days, F.col(bound)).otherwise(F.lit(0.0))).alias("projected_demand_threshold")))
    j = inventory.select("sku_id", "current_stock").join(threshold, "sku_id")
    return (j.where(F.col("current_stock").isNotNull() & (F.col("current_stock") < F.col("projected_demand_threshold")))
             .select("sku_id", F.lit("Low Stock").alias("alert_type"), "current_stock", "projected_demand_threshold",
                     calendar.epoch_instant(F.lit(as_of)).alias("alert_time"),
                     F.format_string("Low stock for %s: %.2f on hand, %.2f needed over the next %d days",
                                     F.col("sku_id"), F.col("current_stock"), F.col("projected_demand_threshold"),
                                     F.lit(days)).alias("message")))


def apply_stock_updates(inventory: DataFrame, updates: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply queued stock corrections: the accepted update with the highest seq wins.

    Accepted: exact sku_id of a current SKU and non-NULL new_stock. Other SKUs
    keep their stock and restock date. Partial aggregation per SKU first.
    """
    latest = (updates.where(F.col("new_stock").isNotNull())
                     .groupBy("sku_id")
                     .agg(F.max_by("new_stock", "seq").alias("_new"), F.count(F.lit(1)).alias("_n")))
    j = inventory.join(latest, "sku_id", "left")
    hit = F.col("_n").isNotNull()
    return (j.withColumn("current_stock", F.when(hit, F.col("_new")).otherwise(F.col("current_stock")))
             .withColumn("last_restock_date", F.when(hit, F.lit(as_of)).otherwise(F.col("last_restock_date")))
             .withColumn("updated_count", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
             .drop("_new", "_n"))
