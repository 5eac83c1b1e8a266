"""Explicit schemas of the input tables.

Raw uploads keep text columns as text: parsing is the cleaning operators' job,
so a malformed value never fails a scan.
"""

from pyspark.sql import types as T

SALES_RAW = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("upload_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("quantity_sold", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("promotion_flag", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("expiry_days", T.IntegerType()),
    T.StructField("seasonality", T.StructType([
        T.StructField("peak_months", T.ArrayType(T.IntegerType())),
        T.StructField("peak_boost", T.DoubleType()),
    ])),
])

INVENTORY = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("current_stock", T.DoubleType()),
    T.StructField("min_stock_level", T.IntegerType()),
    T.StructField("supplier_lead_time", T.IntegerType()),
    T.StructField("expiry_date", T.StringType()),
    T.StructField("last_restock_date", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("lead_time_days", T.StringType()),
    T.StructField("min_order_qty", T.StringType()),
    T.StructField("primary_products", T.StringType()),
    T.StructField("location", T.StringType()),
])

SKU_SUPPLIERS = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("is_primary_supplier", T.BooleanType()),
    T.StructField("contract_price_multiplier", T.DoubleType()),
    T.StructField("payment_terms", T.StringType()),
])

STOCK_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("new_stock", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("promised_date", T.DateType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("ordered_qty", T.DoubleType()),
    T.StructField("received_qty", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quality_issue", T.BooleanType()),
])

CALENDAR_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("impact", T.DoubleType()),
])

HOLIDAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
])

PRICE_BANDS = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
])

SKU_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("sku_id", T.StringType()),
])

TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

FORECAST = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

SALES_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "sales_raw": SALES_RAW,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "suppliers": SUPPLIERS,
    "sku_suppliers": SKU_SUPPLIERS,
    "stock_updates": STOCK_UPDATES,
    "deliveries": DELIVERIES,
    "calendar_events": CALENDAR_EVENTS,
    "holidays": HOLIDAYS,
    "exchange_rates": EXCHANGE_RATES,
    "price_bands": PRICE_BANDS,
    "sku_aliases": SKU_ALIASES,
    "sales_uploads": SALES_UPLOADS,
}
