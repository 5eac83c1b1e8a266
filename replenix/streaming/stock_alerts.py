"""Streaming stock alerts: apply stock updates as they arrive and re-evaluate alerts.

A stateful streaming aggregate keeps, per SKU, the accepted update with the
highest ``seq`` (one state row per SKU, updated in place in update mode).
Each micro-batch evaluates only the SKUs that it changed and stores their new stock with their
alert, if any, under its batch id, so a replayed batch rewrites its own rows. Each start and every
``SUMMARY_EVERY`` batches write a summary of all SKUs. The present state is the newest summary
with the changes since. Updates for unknown SKUs and NULL stock are ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from replenix.operators import inventory as inv
from replenix.sources import schemas
from replenix.sources.files import partition_values


SUMMARY_EVERY = 100


def _summaries(spark: SparkSession, out: str) -> list[str]:
    return partition_values(spark, f"{out}/summaries", "after")


def _write_summary(spark: SparkSession, state: DataFrame, out: str, after: int) -> None:
    """Store the state that holds once batch ``after`` is applied; the running number keeps earlier summaries in place."""
    state.write.parquet(f"{out}/summaries/after={after + 1:012d}-{len(_summaries(spark, out)):06d}")


def current_state(spark: SparkSession, out: str) -> DataFrame | None:
    """``new_stock`` (NULL if never updated) and ``alert`` (NULL if none) of every SKU after all batches so far; None before the first start."""
    summaries = _summaries(spark, out)
    if not summaries:
        return None
    rows = spark.read.parquet(f"{out}/summaries/after={summaries[-1]}").withColumn("batch_id", F.lit(-1))
    since = int(summaries[-1].split("-")[0]) - 1  # this batch may have been replayed after the summary
    if any(int(b) >= since for b in partition_values(spark, f"{out}/changes", "batch_id")):
        rows = rows.unionByName(spark.read.parquet(f"{out}/changes").where(F.col("batch_id") >= since).select(rows.columns))
    return rows.groupBy("sku_id").agg(F.max_by(F.struct("new_stock", "alert"), "batch_id").alias("s")).select("sku_id", "s.*")


def evaluate(inventory: DataFrame, latest: DataFrame, demand: DataFrame, primary: DataFrame, as_of: dt.date) -> DataFrame:
    """``new_stock`` and ``alert`` of each SKU in ``inventory``."""
    updated = apply_latest(inventory, latest, as_of)
    alerts = inv.stock_alerts(inv.reorder_recommendations(updated, None, primary, demand=demand))
    alerts = alerts.select("sku_id", F.struct(*[c for c in alerts.columns if c != "sku_id"]).alias("alert"))
    return inventory.select("sku_id").join(latest.select("sku_id", "new_stock"), "sku_id", "left").join(alerts, "sku_id", "left")


def _writer(spark: SparkSession, inventory: DataFrame, demand: DataFrame, primary: DataFrame, out: str,
            as_of: dt.date):
    def write(changed: DataFrame, batch_id: int) -> None:
        latest = changed.select("sku_id", F.col("latest.new_stock").alias("new_stock")).persist()
        touched = inventory.join(latest, "sku_id", "left_semi")
        evaluate(touched, latest, demand, primary, as_of).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        latest.unpersist()
        if batch_id % SUMMARY_EVERY == SUMMARY_EVERY - 1:
            _write_summary(spark, current_state(spark, out), out, batch_id)
    return write


def apply_latest(inventory: DataFrame, latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Inventory with each SKU's latest accepted stock and restock date ``as_of``."""
    j = inventory.join(latest.select("sku_id", F.col("new_stock").alias("_new")), "sku_id", "left")
    hit = F.col("_new").isNotNull()
    return (j.withColumn("current_stock", F.when(hit, F.col("_new")).otherwise(F.col("current_stock")))
             .withColumn("last_restock_date", F.when(hit, F.lit(as_of)).otherwise(F.col("last_restock_date")))
             .drop("_new"))


def run_stock_alert_stream(spark: SparkSession, inbox: str, inventory: DataFrame, sales: DataFrame,
                           primary: DataFrame, out: str, checkpoint: str, as_of: dt.date,
                           files_per_batch: int = 1, available_now: bool = True):
    """Start (and with ``available_now`` run to completion) the stock-update stream over ``inbox``.

    The static inputs (current inventory, per-SKU line demand, primary
    suppliers) are written once under ``out`` and read back, so a micro-batch
    never recomputes them from the sales history.
    """
    static = f"{out}/static/{uuid.uuid4().hex}"  # fresh per start; earlier starts' copies stay
    for name, df in (("inventory", inventory), ("demand", inv.line_demand(sales)), ("primary", primary)):
        df.write.parquet(f"{static}/{name}")
    inventory = spark.read.parquet(f"{static}/inventory")
    demand = spark.read.parquet(f"{static}/demand")
    primary = spark.read.parquet(f"{static}/primary")
    updates = (spark.readStream.schema(schemas.STOCK_UPDATES).option("maxFilesPerTrigger", files_per_batch)
                    .parquet(inbox))
    before = current_state(spark, out)
    latest = (inventory.select("sku_id", F.lit(None).cast("double").alias("new_stock")).limit(0) if before is None
              else before.where("new_stock is not null").select("sku_id", "new_stock"))
    done = max(map(int, partition_values(spark, f"{out}/changes", "batch_id")), default=-1)
    _write_summary(spark, evaluate(inventory, latest, demand, primary, as_of), out, done)
    known = inventory.select("sku_id")
    accepted = updates.where(F.col("new_stock").isNotNull()).join(known, "sku_id", "left_semi")
    state = accepted.groupBy("sku_id").agg(F.max_by(F.struct("seq", "new_stock"), "seq").alias("latest"),
                                           F.count(F.lit(1)).alias("n_updates"))
    writer = (state.writeStream.outputMode("update")
                   .foreachBatch(_writer(spark, inventory, demand, primary, out, as_of))
                   .option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def final_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold after every update so far."""
    return current_state(spark, out).where("alert is not null").select("sku_id", "alert.*")


def alert_history(spark: SparkSession, out: str) -> DataFrame:
    """Alerts of the SKUs that each batch changed, by ``batch_id``."""
    return spark.read.parquet(f"{out}/changes").where("alert is not null").select("sku_id", "alert.*", "batch_id")
