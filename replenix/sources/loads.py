"""Keyed loads of the store's tables.

Each load is a DataFrame function from (stored table, batch) to the new
stored table; :class:`replenix.sources.files.StoredTable` persists it as a
new version so a load never overwrites what it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def build_product_dim(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products that both sell and are listed, with catalogue attributes.

    peak_months is kept as compact JSON text in stored order (``[]`` for an
    empty list, NULL without seasonality).
    """
    sold = sales.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    season = F.col("seasonality")
    return (products.join(sold, "sku_id", "left_semi")
                    .select("sku_id", "sku_name", "category", "base_price", "expiry_days",
                            F.when(season.isNotNull(), F.to_json(season["peak_months"])).alias("peak_months"),
                            season["peak_boost"].alias("peak_boost")))


def append_sales(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored sales plus the batch's lines; duplicates stay."""
    cols = ("date", "sku_id", "quantity_sold", "price", "category", "promotion_flag")
    return stored.select(*cols).unionByName(batch.select(*cols))


def insert_missing(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   prefer: Sequence[Column] | None = None) -> DataFrame:
    """Insert batch rows whose key is not stored yet; stored rows win.

    Within the batch one row per key is kept: the smallest by ``prefer``
    (default: the whole row), so the result never depends on input order.
    """
    cols = stored.columns
    rank = F.struct(*(prefer or [F.col(c) for c in cols]))
    one = (batch.select(*cols).groupBy(*keys)
                .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c not in keys]), rank).alias("_r"))
                .select(*keys, "_r.*")
                .select(*cols))
    new = one.join(stored.select(*keys), list(keys), "left_anti")
    return stored.unionByName(new)


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str = "sku_id") -> DataFrame:
    """Batch rows replace stored rows with the same key; other stored rows stay."""
    return stored.join(batch.select(key), key, "left_anti").unionByName(batch.select(*stored.columns))
