"""Sales prices put right against the catalogue, and what promotions earn at those prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from replenix.session import run_dir

BROADCAST_SKUS = 100_000  # about 10 MB of ids and prices


def beside_sales(per_sku: DataFrame) -> DataFrame:
    """A stored table with one row per SKU, marked for joins that never sort sales: a hot SKU's lines would be sorted in one task.

    Up to ``BROADCAST_SKUS`` rows go to all tasks. More are shuffled by SKU, and each task keeps only its own in memory.
    """
    few = per_sku.limit(BROADCAST_SKUS + 1).count() <= BROADCAST_SKUS
    return per_sku.hint("broadcast" if few else "shuffle_hash")


def reference_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``reference_price`` per SKU: its catalogue price, or the exact median of its sales prices if the catalogue has none.

    Prices are counted by value first, so a hot SKU sends each price once. The result is stored in the work folder.
    """
    spark = sales.sparkSession
    path = run_dir(spark, "reference_prices")
    listed = products.where(F.col("base_price") > 0).groupBy("sku_id").agg(F.min("base_price").cast("double").alias("reference_price"))
    listed.write.parquet(f"{path}/listed")
    unlisted = sales.where("price > 0 and sku_id is not null").join(beside_sales(spark.read.parquet(f"{path}/listed")), "sku_id", "left_anti")
    counted = unlisted.groupBy("sku_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    counted.groupBy("sku_id").agg(F.percentile("price", F.lit(0.5), F.col("_n")).alias("reference_price")).write.parquet(f"{path}/unlisted")
    return spark.read.parquet(f"{path}/listed", f"{path}/unlisted")


def repair_prices(sales: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sales line with ``reference_price``, ``status`` and ``repaired_price``.

    A price fits between half and twice the reference. One that fits only after
    division by its month's exchange rate was typed in local currency and is ``converted``. Lines
    without a price are ``missing``, and those that nothing explains ``unresolved``; both have no repaired price.
    """
    monthly = rates.where(F.col("exchange_rate") > 0).groupBy(F.col("period").alias("_period")).agg(F.min("exchange_rate").alias("_rate"))
    priced = sales.join(beside_sales(reference_prices(sales, products)), "sku_id", "left").join(monthly, F.date_format("date", "yyyy-MM") == F.col("_period"), "left")
    fits = lambda price: F.coalesce((2 * price >= F.col("reference_price")) & (price <= 2 * F.col("reference_price")), F.lit(False))
    in_dollars = F.col("price") / F.col("_rate")
    status = (F.when(F.coalesce(F.col("price") <= 0, F.lit(True)), "missing").when(fits(F.col("price")), "kept")
              .when(fits(in_dollars), "converted").otherwise("unresolved"))
    repaired = F.when(F.col("status") == "kept", F.col("price")).when(F.col("status") == "converted", in_dollars)
    return priced.withColumn("status", status).withColumn("repaired_price", repaired).select(*sales.columns, "reference_price", "status", "repaired_price")


def promotion_impact(repaired: DataFrame) -> DataFrame:
    """Units and revenue of promoted lines against what as many normal lines of the same month would have brought.

    A SKU's month counts only if it has lines of both kinds.
    """
    lines = repaired.where("sku_id is not null and promotion_flag is not null and repaired_price is not null")
    promoted, revenue = F.col("promotion_flag"), F.col("quantity_sold") * F.col("repaired_price")
    months = lines.groupBy("sku_id", F.trunc("date", "month").alias("_month")).agg(
        F.count_if(promoted).alias("n"), F.count_if(~promoted).alias("_normal"),
        *[F.sum(F.when(kind, value)).alias(name) for name, kind, value in (
            ("units", promoted, F.col("quantity_sold")), ("revenue", promoted, revenue),
            ("_units", ~promoted, F.col("quantity_sold")), ("_revenue", ~promoted, revenue))])
    usual = lambda total: F.sum(F.col("n") * F.col(total) / F.col("_normal"))
    sums = months.where("n > 0 and _normal > 0").groupBy("sku_id").agg(
        F.sum("n").alias("n_promo_lines"), F.sum("units").alias("promo_units"), usual("_units").alias("expected_units"),
        F.sum("revenue").alias("promo_revenue"), usual("_revenue").alias("expected_revenue"))
    uplift = lambda kind: F.when(F.col(f"expected_{kind}") > 0, 100 * (F.col(f"promo_{kind}") / F.col(f"expected_{kind}") - 1)).alias(f"{kind}_uplift_pct")
    return sums.select("sku_id", "n_promo_lines", "promo_units", "expected_units", uplift("units"), "promo_revenue", "expected_revenue", uplift("revenue"))
