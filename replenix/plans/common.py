"""Shared inputs of the jobs: the cleaned sales, current inventory and suppliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replenix.operators import cleaning, inventory as inv
from replenix.sources.tables import Tables

# Reporting date of the jobs: the end of the sales history.
AS_OF = dt.date(2025, 12, 31)


class Inputs:
    """Lazily built inputs shared by the jobs over one folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self._stored_sales: DataFrame | None = None

    def store_sales(self, path: str) -> Inputs:
        """Write the cleaned lines to ``path``, a new folder, and read them from there from now on."""
        self.sales.write.parquet(path)
        self._stored_sales = self.spark.read.parquet(path)
        return self

    @property
    def sales(self) -> DataFrame:
        """Cleaned sales lines."""
        if self._stored_sales is not None:
            return self._stored_sales
        return cleaning.clean_sales(self.t.sales_raw, self.t.sku_aliases, self.t.holidays)

    @property
    def inventory(self) -> DataFrame:
        """Current inventory: the latest load per SKU."""
        return inv.current_inventory(self.t.inventory)

    @property
    def primary(self) -> DataFrame:
        return inv.primary_suppliers(self.t.sku_suppliers, self.t.suppliers)

    def recommendations(self, inventory: DataFrame | None = None) -> DataFrame:
        return inv.reorder_recommendations(self.inventory if inventory is None else inventory, self.sales, self.primary)
