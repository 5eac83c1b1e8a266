"""Which supplier to order from, and how well the reorder policy would have served past demand."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from replenix.functions import parsing, rules

SIMULATION = ("sku_id string, n_days int, demand_units double, lost_units double, fill_rate double, stockout_days int, n_orders int, "
              "ordered_units double, mean_stock double")


def choose_suppliers(recommendations: DataFrame, demand: DataFrame, mapping: DataFrame, suppliers: DataFrame, products: DataFrame,
                     primary: DataFrame, cover_days: int = rules.COVER_DAYS, unit_cost: float = rules.UNIT_COST) -> DataFrame:
    """For every SKU that needs a reorder, the best of all suppliers mapped to it, and the order's cost.

    Suppliers that deliver before the stock runs out compete on price, then on
    lead time. If none does, the fastest wins, then the cheapest. ``demand`` is the unrounded mean demand per line.
    """
    terms = suppliers.groupBy("supplier_id").agg(
        F.min("name").alias("supplier_name"), F.min(parsing.parse_int_text(F.col("lead_time_days"), 1)).alias("lead"),
        F.min(parsing.parse_int_text(F.col("min_order_qty"), 1)).alias("moq"))
    offers = mapping.groupBy("sku_id", "supplier_id").agg(F.min("contract_price_multiplier").alias("_factor")).join(terms, "supplier_id")
    base = products.groupBy("sku_id").agg(F.min("base_price").alias("_base"))
    needed = (recommendations.where("reorder_needed").select("sku_id", "current_stock", "days_of_supply")
              .join(demand.select("sku_id", F.col("avg_line_demand").alias("_avg")), "sku_id", "left").join(base, "sku_id", "left"))
    priced = (needed.join(offers, "sku_id", "left").withColumn("price", F.coalesce("_base", F.lit(float(unit_cost))) * F.col("_factor"))
              .withColumn("in_time", F.coalesce(F.col("lead") <= F.col("days_of_supply"), F.lit(False))))
    first, second = (F.when(F.col("in_time"), a).otherwise(b) for a, b in ((F.col("price"), F.col("lead")), (F.col("lead"), F.col("price"))))
    rank = F.struct(~F.col("in_time"), first, second, F.col("supplier_id"))
    chosen = F.min_by(F.struct("supplier_id", "supplier_name", "lead", "moq", "price", "in_time"), rank)
    best = priced.groupBy("sku_id").agg(chosen.alias("c"), F.count("supplier_id").cast("int").alias("n_candidates"),
                                        F.first("current_stock").alias("_stock"), F.coalesce(F.first("_avg"), F.lit(rules.DEFAULT_AVG_DEMAND)).alias("_avg"))
    best = best.join(primary.select("sku_id", F.col("supplier_id").alias("_primary")), "sku_id", "left")
    quantity = F.when(F.col("n_candidates") > 0, F.greatest(F.col("c.moq").cast("long"), parsing.trunc_long(
        F.col("_avg") * (F.col("c.lead") + cover_days) - F.col("_stock"))))
    return best.withColumn("order_quantity", quantity).select(
        "sku_id", "c.supplier_id", "c.supplier_name", F.col("c.lead").alias("lead_time_days"), F.coalesce("c.in_time", F.lit(False)).alias("in_time"),
        F.col("c.price").alias("unit_price"), "order_quantity", (F.col("order_quantity") * F.col("c.price")).alias("order_cost"), "n_candidates",
        F.coalesce(F.col("c.supplier_id") == F.col("_primary"), F.lit(False)).alias("is_primary"))


def replay(demand: Iterable[float], lead: int, least_order: int, least_stock: int, cover_days: int = rules.COVER_DAYS) -> dict:
    """One SKU's days under the reorder policy.

    Numbers stay exact (whole, or fractions as written), so a stock that just
    touches the reorder point orders on every machine.
    """
    stock, due, coming = max(least_order, 0), None, 0
    total = lost = held = ordered = 0
    stockouts = orders = days = 0
    for day, units in enumerate(demand):
        units = max(int(units) if float(units).is_integer() else Fraction(repr(float(units))), 0)
        if due == day:
            stock, due = stock + coming, None
        sold = min(stock, units)
        stock -= sold
        total, lost, held, days = total + units, lost + units - sold, held + stock, day + 1
        stockouts += sold < units
        # The mean is total / days; both sides are multiplied by days instead.
        if due is None and stock * days <= total * lead + max(3 * total, least_stock * days):
            coming = max(least_order, int(Fraction(total * (lead + cover_days) - stock * days) / days))
            if coming > 0:
                due, orders, ordered = day + max(1, lead), orders + 1, ordered + coming
    return {"n_days": days, "demand_units": float(total), "lost_units": float(lost), "fill_rate": float(1 - Fraction(lost) / total) if total else None,
            "stockout_days": stockouts, "n_orders": orders, "ordered_units": float(ordered), "mean_stock": float(Fraction(held) / days)}


def histories(series: DataFrame) -> DataFrame:
    """Each SKU's days as two arrays of numbers, positions from 0 and units.

    Python gets them as compact arrays. Days as records would each become a Python object, many times their size.
    """
    return series.select("sku_id", "n", F.transform("days", lambda day: day["t"] - 1).alias("at"), F.col("days.q").alias("units"))


def simulate_reorder_policy(series: DataFrame, policy: DataFrame) -> DataFrame:
    """How much demand each SKU's history would have met under the reorder policy, and with how much stock.

    ``series`` has each SKU's days as one array (``days`` and ``n``, bounded by the calendar), and ``policy`` its
    ``lead_time_days``, ``min_order_qty`` and ``min_stock_level``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                demand = np.zeros(r.n)
                demand[r.at] = r.units
                rows.append({"sku_id": r.sku_id} | replay(demand.tolist(), r.lead_time_days, r.min_order_qty, r.min_stock_level))
            if rows:
                yield pd.DataFrame(rows)

    terms = policy.select("sku_id", "lead_time_days", "min_order_qty", F.coalesce("min_stock_level", F.lit(rules.DEFAULT_MIN_STOCK)).alias("min_stock_level"))
    return histories(series).join(terms, "sku_id").mapInPandas(run, SIMULATION)
