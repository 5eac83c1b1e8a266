"""Typed scans of the store's tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from replenix.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail if a table as stored lacks a column. A scan with a schema of its own would fill it with NULL."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {missing}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (columns bind by name)."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).sales_raw`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
