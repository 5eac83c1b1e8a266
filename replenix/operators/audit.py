"""Checks of records against each other: re-sent till lines, stock counts, calendar events and catalogue prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from replenix.functions import digests, rules


def _ordered(columns: Sequence[str]) -> Column:
    """A struct that sorts by the columns in turn, with NULL last."""
    return F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))])


def deduplicate_lines(lines: DataFrame, key: str = "record_id", arrival: Sequence[str] = ("received_at", "upload_file")) -> DataFrame:
    """One whole row per ``key``: the copy that arrived first, with ``n_copies`` and ``conflicting``.

    Ties of arrival go to the lowest values of the other columns in their
    order, NULL last. Copies conflict if they differ in a column other than
    ``arrival``, which their digests tell. All of it is one aggregate that combines before the shuffle, so a line may
    have any number of copies, and only the first one's values are moved.
    """
    content = [c for c in lines.columns if c not in (key, *arrival)]
    one, two = digests.row_digest(content)
    best = lines.groupBy(key).agg(F.min(_ordered([*arrival, *content])).alias("_row"), F.count(F.lit(1)).alias("n_copies"),
                                  ((F.min(one) != F.max(one)) | (F.min(two) != F.max(two))).alias("conflicting"))
    return best.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in lines.columns],
                       "n_copies", "conflicting")


def dropped_copies(lines: DataFrame, kept: DataFrame, key: str = "record_id") -> DataFrame:
    """The rows of ``lines`` that ``kept`` (from :func:`deduplicate_lines`) leaves out.

    Equal copies are one row with their number in ``n_dropped``.
    """
    row = F.struct(*[F.col(c) for c in lines.columns])
    repeated = kept.where("n_copies > 1").select(F.col(key).alias("_key"), row.alias("_kept"))
    copies = lines.join(repeated, F.col(key) == F.col("_key")).groupBy(*lines.columns, "_kept").agg(F.count(F.lit(1)).alias("_n"))
    left = F.col("_n") - row.eqNullSafe(F.col("_kept")).cast("long")
    return copies.select(*lines.columns, left.alias("n_dropped")).where("n_dropped > 0")


def utc_day(time: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def stock_reconciliation(loads: DataFrame, deliveries: DataFrame, daily: DataFrame) -> DataFrame:
    """Each two successive stock counts of a SKU beside what deliveries and sales in between should have left.

    A day's count is its latest load with a stock. Counts come before the day's
    trade. Each count reads running totals of goods received and sold on
    earlier days, and the difference of two totals is what moved between them: no range join.
    """
    counts = (loads.where(F.col("current_stock").isNotNull()).groupBy("sku_id", utc_day("loaded_at").alias("date"))
              .agg(F.max_by("current_stock", F.struct("loaded_at", "current_stock", "sku_name")).alias("stock")))
    once = deliveries.groupBy("delivery_id").agg(F.min(F.struct("sku_id", "received_date", "received_qty")).alias("d")).select("d.*")
    received = (once.where(F.col("received_date").isNotNull()).groupBy("sku_id", F.col("received_date").alias("date"))
                .agg(F.sum("received_qty").alias("received")))
    zero = F.lit(0.0)
    moves = received.select("sku_id", "date", F.coalesce("received", zero).alias("received"), zero.alias("sold")).unionByName(
        daily.select("sku_id", "date", zero.alias("received"), F.col("quantity_sold").alias("sold")))
    rows = counts.select("sku_id", "date", F.lit(0).alias("_after"), "stock", zero.alias("received"), zero.alias("sold")).unionByName(
        moves.select("sku_id", "date", F.lit(1).alias("_after"), F.lit(None).cast("double").alias("stock"), "received", "sold"))
    so_far = Window.partitionBy("sku_id").orderBy("date", "_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.select("sku_id", "date", "_after", "stock", F.sum("received").over(so_far).alias("received"), F.sum("sold").over(so_far).alias("sold"))
    before = Window.partitionBy("sku_id").orderBy("date")
    pairs = totals.where("_after = 0").select(
        "sku_id", F.lag("date").over(before).alias("from_date"), F.col("date").alias("to_date"), F.lag("stock").over(before).alias("opening_stock"),
        (F.col("received") - F.lag("received").over(before)).alias("received_qty"), (F.col("sold") - F.lag("sold").over(before)).alias("sold_qty"),
        F.col("stock").alias("counted_stock")).where("from_date is not null")
    expected = pairs.withColumn("expected_stock", F.col("opening_stock") + F.col("received_qty") - F.col("sold_qty"))
    return expected.select("sku_id", "from_date", "to_date", "opening_stock", "received_qty", "sold_qty", "expected_stock", "counted_stock",
                           (F.col("counted_stock") - F.col("expected_stock")).alias("discrepancy"))


def event_impact(daily: DataFrame, events: DataFrame, products: DataFrame, weeks: int = 4) -> DataFrame:
    """How much each event moved each category's demand, against the same weekday up to ``weeks`` weeks before and after.

    Days with an event of their own and days outside the sales history don't
    serve for comparison. Days without sales count as 0.
    """
    category = products.groupBy("sku_id").agg(F.first("category", ignorenulls=True).alias("category"))
    totals = (daily.join(category, "sku_id", "left").groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"), "date")
              .agg(F.sum("quantity_sold").alias("units")))
    # One row: the span of the history and all categories, a short list however many sales there are.
    span = totals.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"), F.sort_array(F.collect_set("category")).alias("categories"))).scalar()
    once = events.groupBy("date", "name").agg(F.min("impact").alias("listed_impact")).withColumn("_span", span)
    inside = lambda day: day.between(F.col("_span.first"), F.col("_span.last"))
    cases = once.where(inside(F.col("date")))
    shifts = F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w])
    days = (cases.select("date", "name", "_span", F.explode(shifts).alias("_shift")).withColumn("day", F.date_add("date", F.col("_shift")))
            .where(inside(F.col("day"))).join(events.select(F.col("date").alias("day")).distinct(), "day", "left_anti"))
    number = days.groupBy("date", "name").agg(F.count(F.lit(1)).cast("int").alias("n_baseline_days"))
    usual = days.join(totals.withColumnRenamed("date", "day"), "day").groupBy("date", "name", "category").agg(F.sum("units").alias("_usual"))
    grid = (cases.select("date", "name", "listed_impact", F.explode("_span.categories").alias("category"))
            .join(number, ["date", "name"], "left").join(usual, ["date", "name", "category"], "left").join(totals, ["date", "category"], "left"))
    n = F.coalesce("n_baseline_days", F.lit(0))
    baseline = F.when(n > 0, F.coalesce("_usual", F.lit(0.0)) / n)
    rows = grid.select("date", "name", "category", F.coalesce("units", F.lit(0.0)).alias("event_units"), n.alias("n_baseline_days"),
                       baseline.alias("baseline_units"), "listed_impact")
    measured = F.when(F.col("baseline_units") > 0, F.col("event_units") / F.col("baseline_units"))
    return (rows.withColumn("measured_impact", measured).withColumn("impact_gap", F.col("measured_impact") - F.col("listed_impact"))
                .select("date", "name", "category", "event_units", "n_baseline_days", "baseline_units", "measured_impact", "listed_impact", "impact_gap"))


def price_variance(sales: DataFrame, products: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """SKU-days with lines whose price strays from the catalogue price by more than ``tolerance``.

    Prices are compared as decimal numbers, so a price exactly at the tolerance
    doesn't stray. Lines without a price don't count, nor do SKUs without a catalogue price.
    """
    base = products.where(F.col("base_price") > 0).groupBy("sku_id").agg(F.min("base_price").alias("base_price"))
    lines = sales.where(F.col("price") > 0).join(base, "sku_id")
    exact = lambda name: F.col(name).try_cast("decimal(18,6)")
    limit = F.lit(Decimal(str(tolerance)))
    gap = F.col("price") - F.col("base_price")
    # Prices too large for the decimal type are far off in any case.
    strays = F.coalesce(F.abs(exact("price") - exact("base_price")) > exact("base_price") * limit, F.abs(gap) > F.col("base_price") * float(tolerance))
    found = lines.withColumn("_strays", strays).groupBy("sku_id", "date").agg(
        F.first("base_price").alias("base_price"), F.count(F.lit(1)).alias("n_lines"), F.count_if("_strays").alias("n_straying"),
        *[f(F.when(F.col("_strays"), F.col("price"))).alias(name) for f, name in ((F.min, "lowest_price"), (F.max, "highest_price"))],
        F.sum(F.when(F.col("_strays"), F.col("quantity_sold") * gap)).alias("revenue_effect"))
    return found.where("n_straying > 0")


def expiring_stock(inventory: DataFrame, daily_forecast: DataFrame, as_of: dt.date, unit_cost: float = rules.UNIT_COST) -> DataFrame:
    """Stock that will expire before forecast demand clears it, and its value, for SKUs in stock with an expiry date.

    ``daily_forecast`` has ``sku_id`` and ``yhat``, units a day until the expiry date; SKUs without one sell nothing.
    """
    stocked = inventory.where(F.col("expiry_date").isNotNull() & (F.col("current_stock") > 0)).join(daily_forecast.select("sku_id", "yhat"), "sku_id", "left")
    rows = stocked.select("sku_id", "expiry_date", "current_stock", F.greatest(F.datediff("expiry_date", F.lit(as_of)), F.lit(0)).alias("days_left"),
                          F.coalesce("yhat", F.lit(0.0)).alias("daily_forecast"))
    rows = rows.withColumn("expected_sales", F.least("current_stock", F.col("daily_forecast") * F.col("days_left")))
    return (rows.withColumn("at_risk_units", F.col("current_stock") - F.col("expected_sales"))
                .withColumn("at_risk_value", F.col("at_risk_units") * F.lit(float(unit_cost))))
