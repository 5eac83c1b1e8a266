"""Streaming daily demand: clean sales files as they arrive and keep per-SKU daily totals.

Design. Each micro-batch is cleaned exactly like the batch job. A line is
late when it arrives ``lateness_days + 1`` days or more after its sale date
(received_at >= date + lateness + 1 days, midnight UTC); late lines go to their
own table and never into totals. The rule is per line, so the result does not
depend on how the stream is cut into batches.

Totals are kept as per-batch partial sums written with ``foreachBatch`` into a
table partitioned by batch id; a replayed batch (after a restart) overwrites
its own partition, so nothing is counted twice. The final daily table is the
sum of the partials, a small aggregate. No state store grows with the number
of SKU-days, and no watermark can discard a valid line because a dirty future
sale date moved it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from replenix.functions import calendar
from replenix.operators import cleaning
from replenix.sources import schemas

# Bytes of waiting files that one batch takes. Every batch has fixed costs, and a single file keeps only one core busy.
BATCH_BYTES = 256 << 20


def late_condition(lateness_days: int = 3):
    """True for lines received at or after sale date + lateness + 1 days, 00:00 UTC."""
    cutoff = calendar.epoch_instant(F.date_add(F.col("date"), lateness_days + 1))
    return F.col("received_at") >= cutoff


def _writer(spark: SparkSession, aliases: DataFrame, holidays: DataFrame, out: str, lateness_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_sales(batch, aliases, holidays, extra=("received_at", "upload_file")).persist()
        try:
            late = late_condition(lateness_days)
            (cleaned.where(late).withColumn("batch_id", F.lit(batch_id))
                    .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id").parquet(f"{out}/late_lines"))
            partial = (cleaned.where(~late & F.col("sku_id").isNotNull())
                              .groupBy("sku_id", "date")
                              .agg(F.sum("quantity_sold").alias("quantity_sold"), F.count(F.lit(1)).alias("n_lines"))
                              .withColumn("batch_id", F.lit(batch_id)))
            (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id").parquet(f"{out}/partials"))
        finally:
            cleaned.unpersist()
    return write


def run_daily_demand_stream(spark: SparkSession, inbox: str, aliases: DataFrame, holidays: DataFrame, out: str,
                            checkpoint: str, lateness_days: int = 3, files_per_batch: int | None = None,
                            available_now: bool = True):
    """Start (and with ``available_now`` run to completion) the stream over ``inbox``.

    ``inbox`` holds Parquet files of raw sales lines with the upload schema. A batch takes waiting files
    up to ``BATCH_BYTES``, or ``files_per_batch`` of them.
    Returns the streaming query handle.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schemas.SALES_RAW).option(*limit).parquet(inbox)
    writer = (stream.writeStream.foreachBatch(_writer(spark, aliases, holidays, out, lateness_days))
                    .option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest_compaction(spark: SparkSession, out: str):
    try:
        summary = spark.read.parquet(f"{out}/compacted")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # only a missing summary means that none was made
            raise
        return None, None
    upto = summary.agg(F.max("upto_batch")).first()[0]
    return upto, summary.where(F.col("upto_batch") == upto).drop("upto_batch")


def daily_demand_result(spark: SparkSession, out: str) -> DataFrame:
    """Daily totals so far: the newest compacted summary plus the partial sums of later batches."""
    upto, summary = _latest_compaction(spark, out)
    partials = spark.read.parquet(f"{out}/partials")
    if upto is not None:
        partials = partials.where(F.col("batch_id") > upto)
    rows = partials.select("sku_id", "date", "quantity_sold", "n_lines")
    if summary is not None:
        rows = rows.unionByName(summary.select("sku_id", "date", "quantity_sold", "n_lines"))
    return (rows.groupBy("sku_id", "date")
                .agg(F.sum("quantity_sold").alias("quantity_sold"), F.sum("n_lines").cast("long").alias("n_lines")))


def compact(spark: SparkSession, out: str) -> int | None:
    """Fold every batch written so far into one summary version of the daily totals.

    The summary is written as a new ``upto_batch`` partition; partials are
    kept (nothing is deleted), but readers skip those already folded in.
    Returns the last folded batch id, or None when there is nothing to fold.
    """
    partials = spark.read.parquet(f"{out}/partials")
    last = partials.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    done, _ = _latest_compaction(spark, out)
    if done is not None and done >= last:
        return done
    totals = daily_demand_result(spark, out).withColumn("upto_batch", F.lit(int(last)))
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("upto_batch").parquet(f"{out}/compacted"))
    return int(last)


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/late_lines")
