"""Load jobs: keyed loads into stored tables, snapshots and the integrity check.

Every job writes under ``out`` (default: a fresh folder for this run under the
session's shared work folder) and returns what it wrote, read back from
storage, so the returned DataFrame carries no recomputation lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from replenix.operators import inventory as inv
from replenix.operators import quality
from replenix.plans.common import AS_OF, Inputs
from replenix.session import run_dir
from replenix.sources import loads, schemas
from replenix.sources.files import StoredTable, read_latest_snapshot, write_snapshot

INVENTORY_STATE = T.StructType([
    T.StructField("sku_id", T.StringType()), T.StructField("sku_name", T.StringType()),
    T.StructField("current_stock", T.DoubleType()), T.StructField("min_stock_level", T.IntegerType()),
    T.StructField("supplier_lead_time", T.IntegerType()), T.StructField("expiry_date", T.DateType()),
    T.StructField("last_restock_date", T.DateType()), T.StructField("loaded_at", T.TimestampType()),
])
SALES_TABLE = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("sku_id", T.StringType()),
    T.StructField("quantity_sold", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()), T.StructField("promotion_flag", T.BooleanType()),
])
PRODUCT_DIM = T.StructType([
    T.StructField("sku_id", T.StringType()), T.StructField("sku_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("base_price", T.DoubleType()),
    T.StructField("expiry_days", T.IntegerType()), T.StructField("peak_months", T.StringType()),
    T.StructField("peak_boost", T.DoubleType()),
])


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def upsert_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reduce the inventory loads to the current state per SKU and store it as a new snapshot."""
    store = StoredTable(spark, f"{_out(spark, out, 'upsert_inventory')}/inventory", INVENTORY_STATE)
    return store.write(Inputs(spark, root).inventory)


def apply_stock_updates(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Apply queued stock updates to the current inventory and store the next snapshot."""
    base = _out(spark, out, "apply_stock_updates")
    i = Inputs(spark, root)
    store = StoredTable(spark, f"{base}/inventory", INVENTORY_STATE)
    current = store.write(i.inventory)  # the state the updates apply to
    updated = inv.apply_stock_updates(current, i.t.stock_updates, as_of)
    counts = updated.select("sku_id", "updated_count")
    written = store.write(updated.drop("updated_count"))
    return written.join(counts, "sku_id").select("sku_id", "current_stock", "last_restock_date", "updated_count")


def build_product_dim(spark: SparkSession, root: str, out: str | None = None, inputs: Inputs | None = None) -> DataFrame:
    """Write the product dimension (products that sell and are listed); a rerun replaces it."""
    i = inputs or Inputs(spark, root)
    path = f"{_out(spark, out, 'build_product_dim')}/products"
    loads.build_product_dim(i.sales, i.t.products).write.mode("overwrite").parquet(path)
    return spark.read.schema(PRODUCT_DIM).parquet(path)


def append_sales(spark: SparkSession, root: str, out: str | None = None, inputs: Inputs | None = None) -> DataFrame:
    """Append the cleaned lines to the stored sales table (append-only, duplicates kept)."""
    path = f"{_out(spark, out, 'append_sales')}/sales"
    batch = (inputs or Inputs(spark, root)).sales
    batch.select(*SALES_TABLE.fieldNames()).write.mode("append").parquet(path)
    return spark.read.schema(SALES_TABLE).parquet(path)


def supplier_preference():
    """Among repeated supplier ids: the smallest contact (NULL last), then the rest of the row."""
    return [F.col("contact").isNull(), F.col("contact"), F.col("name"), F.col("lead_time_days"),
            F.col("min_order_qty"), F.col("primary_products"), F.col("location")]


def _insert(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame, keys, prefer=None) -> DataFrame:
    store = StoredTable(spark, path, schema)
    return store.write(loads.insert_missing(store.read(), batch, keys, prefer))


def insert_missing_suppliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load suppliers: only unseen supplier ids are inserted; stored rows win."""
    path = f"{_out(spark, out, 'insert_missing_suppliers')}/suppliers"
    return _insert(spark, path, schemas.SUPPLIERS, Inputs(spark, root).t.suppliers, ["supplier_id"], supplier_preference())


def insert_missing_sku_suppliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the SKU-supplier map: only unseen (sku_id, supplier_id) pairs are inserted."""
    path = f"{_out(spark, out, 'insert_missing_sku_suppliers')}/sku_suppliers"
    return _insert(spark, path, schemas.SKU_SUPPLIERS, Inputs(spark, root).t.sku_suppliers, ["sku_id", "supplier_id"])


def insert_missing_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load calendar events keyed by (date, name): only unseen keys are inserted."""
    path = f"{_out(spark, out, 'insert_missing_events')}/calendar_events"
    return _insert(spark, path, schemas.CALENDAR_EVENTS, Inputs(spark, root).t.calendar_events, ["date", "name"])


def integrity_findings(sales: DataFrame, raw_sales: DataFrame, products: DataFrame, inventory: DataFrame,
                       suppliers: DataFrame, mapping: DataFrame, events: DataFrame) -> DataFrame:
    """Orphan foreign keys, duplicate keys and NULL required values as one findings table."""
    def orphans(child: DataFrame, col: str, parent: DataFrame, pcol: str, table: str) -> DataFrame:
        keys = parent.select(F.col(pcol).alias(col)).distinct()
        # Count per key first (combined map-side), then anti-join the small distinct set.
        counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
        return (counts.join(keys, col, "left_anti").withColumnRenamed(col, "subject")
                      .select(F.lit("orphan").alias("check"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "subject", "n_rows"))

    def dups(df: DataFrame, keys, table: str) -> DataFrame:
        subject = F.concat_ws("|", *[F.date_format(F.col(k), "yyyy-MM-dd") if dict(df.dtypes)[k] == "date" else F.col(k)
                                     for k in keys])
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
                  .select(F.lit("duplicate").alias("check"), F.lit(table).alias("table_name"),
                          F.lit(",".join(keys)).alias("column_name"), subject.alias("subject"), "n_rows"))

    nulls_agg = raw_sales.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("date", "sku_id", "quantity_sold")])
    nulls = (nulls_agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n"))
                                                  for c in ("date", "sku_id", "quantity_sold")])).alias("x"))
                      .where(F.col("x.n") > 0)
                      .select(F.lit("null").alias("check"), F.lit("sales_raw").alias("table_name"),
                              F.col("x.c").alias("column_name"), F.col("x.c").alias("subject"), F.col("x.n").alias("n_rows")))
    parts = [
        orphans(mapping, "supplier_id", suppliers, "supplier_id", "sku_suppliers"),
        orphans(mapping, "sku_id", products, "sku_id", "sku_suppliers"),
        orphans(inventory, "sku_id", products, "sku_id", "inventory"),
        orphans(sales, "sku_id", products, "sku_id", "sales"),
        dups(suppliers, ["supplier_id"], "suppliers"),
        dups(mapping, ["sku_id", "supplier_id"], "sku_suppliers"),
        dups(events, ["date", "name"], "calendar_events"),
        dups(products, ["sku_id"], "products"),
        nulls,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_integrity(spark: SparkSession, root: str, inputs: Inputs | None = None) -> DataFrame:
    """Integrity findings over the tables as given."""
    i = inputs or Inputs(spark, root)
    t = i.t
    return integrity_findings(i.sales, t.sales_raw, t.products, t.inventory, t.suppliers, t.sku_suppliers,
                              t.calendar_events)


def initial_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full load in foreign-key order into empty stored tables, then the integrity report.

    Products, sales, inventory, suppliers, mappings, events. Returns the row
    count of each stored table after the load.
    """
    base = _out(spark, out, "initial_load")
    inputs = Inputs(spark, root).store_sales(f"{base}/cleaned_sales")  # three steps read the cleaned lines
    products = build_product_dim(spark, root, base, inputs)
    sales = append_sales(spark, root, base, inputs)
    inventory = upsert_inventory(spark, root, out=base)
    suppliers = insert_missing_suppliers(spark, root, out=base)
    mapping = insert_missing_sku_suppliers(spark, root, out=base)
    events = insert_missing_events(spark, root, out=base)
    # The loaded tables have lost duplicates and unsold products, so the sources are what to check.
    check_integrity(spark, root, inputs).write.mode("errorifexists").parquet(f"{base}/integrity_report")
    counts = None
    for name, df in (("products", products), ("sales", sales), ("inventory", inventory), ("suppliers", suppliers),
                     ("sku_suppliers", mapping), ("calendar_events", events)):
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def join_inventory_snapshot(spark: SparkSession, root: str, run_date: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Merge sales lines with current inventory and store the result as a dated snapshot."""
    from replenix.plans import jobs
    path = f"{_out(spark, out, 'join_inventory')}/sales_with_inventory"
    write_snapshot(jobs.join_inventory(spark, root), path, run_date)
    return read_latest_snapshot(spark, path)
