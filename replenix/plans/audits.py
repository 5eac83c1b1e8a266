"""Jobs that check records against each other: uploads, till lines, stock counts, events, prices, suppliers and expiry dates.

Jobs that write do so under ``out`` (default: a fresh folder for this run under the session's
shared work folder) and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from replenix.functions import parsing, rules
from replenix.operators import audit, availability, cleaning, inventory as inv, pricing, purchasing, series
from replenix.operators.forecast import native
from replenix.plans.common import AS_OF, Inputs
from replenix.session import run_dir
from replenix.sources import uploads

UPLOAD_COLUMNS = ("date", "sku_id", "quantity_sold", "price", "category")


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def scan_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed records of the branches' CSV and JSON sales files.

    Writes ``records``, ``bad_records`` (what failed to type, as the branch wrote
    it) and ``rejected_files`` (with the reason). Each file is parsed once.
    """
    base = _out(spark, out, "scan_uploads")
    found = uploads.type_records(uploads.read_records(Inputs(spark, root).t.sales_uploads, UPLOAD_COLUMNS))
    record = F.when(F.size("bad_columns") > 0, F.col("record"))  # good records needn't be stored twice
    found.withColumn("record", record).write.parquet(f"{base}/scanned")
    found = spark.read.parquet(f"{base}/scanned")
    found.where("reason is not null").select("upload_id", "file_name", "reason").write.parquet(f"{base}/rejected_files")
    found.where("record is not null").select("upload_id", "file_name", "row_no", "bad_columns", "record").write.parquet(f"{base}/bad_records")
    return found.where("row_no is not null").select("upload_id", "row_no", *UPLOAD_COLUMNS, "bad_columns")


def deduplicate_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every till line once, as it first arrived. Writes ``lines`` and ``dropped_copies``.

    Most lines have no copies. All are shuffled once to count them, and only repeated ones are compared.
    """
    base = _out(spark, out, "deduplicate_sales")
    lines = Inputs(spark, root).t.sales_raw
    lines.withColumn("n_copies", F.count(F.lit(1)).over(Window.partitionBy("record_id"))).write.parquet(f"{base}/counted")
    counted = spark.read.parquet(f"{base}/counted")
    repeated = counted.where("n_copies > 1").select(lines.columns)
    single = counted.where("n_copies = 1").withColumn("conflicting", F.lit(False))
    single.unionByName(audit.deduplicate_lines(repeated)).write.parquet(f"{base}/lines")
    kept = spark.read.parquet(f"{base}/lines")
    audit.dropped_copies(repeated, kept).write.parquet(f"{base}/dropped_copies")
    return kept


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Successive stock counts per SKU against deliveries and sales in between."""
    i = Inputs(spark, root)
    return audit.stock_reconciliation(i.t.inventory, i.t.deliveries, series.daily_demand(i.sales))


def stock_availability(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How long each SKU was out of stock up to the end of ``as_of``, and how much stock it held on average."""
    tables = Inputs(spark, root).t
    return availability.stock_availability(tables.inventory, tables.stock_updates, as_of + dt.timedelta(days=1))


def event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Measured demand effect of each calendar event per category, beside the listed one."""
    i = Inputs(spark, root)
    return audit.event_impact(series.daily_demand(i.sales), i.t.calendar_events, i.t.products)


def price_variance_alerts(spark: SparkSession, root: str, tolerance: float = 0.15) -> DataFrame:
    """SKU-days sold at prices that stray from the catalogue price."""
    i = Inputs(spark, root)
    return audit.price_variance(i.sales, i.t.products, tolerance)


def expiring_stock(spark: SparkSession, root: str, as_of: dt.date = AS_OF, unit_cost: float = rules.UNIT_COST) -> DataFrame:
    """Current stock that will expire before the TSB forecast clears it, and its value."""
    i = Inputs(spark, root)
    return audit.expiring_stock(i.inventory, native.tsb_forecast_level(series.daily_demand(i.sales)), as_of, unit_cost)


def repair_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales prices restated in dollars. Writes ``repaired`` and, for lines without a usable price, ``set_aside``."""
    base = _out(spark, out, "repair_prices")
    i = Inputs(spark, root)
    sales = i.sales.select("record_id", "date", "sku_id", "quantity_sold", "price")
    pricing.repair_prices(sales, i.t.products, i.t.exchange_rates).write.parquet(f"{base}/repaired")
    repaired = spark.read.parquet(f"{base}/repaired")
    repaired.where(F.col("status").isin("missing", "unresolved")).write.parquet(f"{base}/set_aside")
    return repaired


def promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether each SKU's promotions pay, at repaired prices."""
    i = Inputs(spark, root)
    sales = i.sales.select("date", "sku_id", "quantity_sold", "price", "promotion_flag")
    return pricing.promotion_impact(pricing.repair_prices(sales, i.t.products, i.t.exchange_rates))


def consolidate_demand(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily demand from till lines, each once, and branch uploads together.

    Writes ``unusable`` (till lines and upload records left out, with the
    reason) and ``demand``; a rerun into the same ``out`` replaces both. Uploaded records are never matched with till lines.
    """
    base, i = _out(spark, out, "consolidate_demand"), Inputs(spark, root)
    work = run_dir(spark, "consolidate_demand_steps")
    tills = deduplicate_sales(spark, root, out=f"{work}/tills")
    till_sales = cleaning.clean_sales(tills.select(i.t.sales_raw.columns), i.t.sku_aliases, i.t.holidays).where("sku_id is not null")
    records = cleaning.normalize_skus(scan_uploads(spark, root, out=f"{work}/uploads"), i.t.sku_aliases)
    usable = F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("quantity_sold").isNotNull()
    sums = lambda lines, name, number: lines.groupBy("sku_id", "date").agg(F.sum(F.col("quantity_sold").cast("double")).alias(name), F.count(F.lit(1)).alias(number))
    both = sums(till_sales, "till_units", "n_till_lines").join(sums(records.where(usable), "upload_units", "n_upload_records"), ["sku_id", "date"], "full")
    both = both.fillna(0, ["till_units", "upload_units", "n_till_lines", "n_upload_records"])
    both.select("sku_id", "date", "till_units", "upload_units", (F.col("till_units") + F.col("upload_units")).alias("total_units"),
                "n_till_lines", "n_upload_records").write.mode("overwrite").parquet(f"{base}/demand")

    lacks = lambda date, quantity: F.when(date.isNull(), "no valid date").when(F.col("sku_id").isNull(), "no SKU").when(quantity.isNull(), "no valid quantity")
    left_out = tills.select(F.lit("till").alias("source"), F.col("record_id").alias("id"), F.lit(None).cast("long").alias("row_no"),
                            lacks(parsing.parse_date(F.col("date")), parsing.parse_quantity(F.col("quantity_sold"))).alias("reason"))
    left_out = left_out.unionByName(records.select(F.lit("upload").alias("source"), F.col("upload_id").alias("id"), "row_no",
                                                   lacks(F.col("date"), F.col("quantity_sold")).alias("reason")))
    left_out.where("reason is not null").write.mode("overwrite").parquet(f"{base}/unusable")
    return spark.read.parquet(f"{base}/demand")


def choose_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The best supplier for every SKU that needs a reorder, and what the order costs."""
    i = Inputs(spark, root)
    return purchasing.choose_suppliers(i.recommendations(), inv.line_demand(i.sales), i.t.sku_suppliers, i.t.suppliers, i.t.products, i.primary)


def simulate_reorder_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every SKU's sales history replayed under the reorder policy."""
    i = Inputs(spark, root)
    current = i.inventory
    policy = i.recommendations(current).select("sku_id", "lead_time_days", "min_order_qty").join(current.select("sku_id", "min_stock_level"), "sku_id")
    return purchasing.simulate_reorder_policy(native.daily_arrays(series.daily_demand(i.sales)), policy)
