"""One demand model learned across all SKUs, for SKUs of any age.

Time is cut into periods as long as the horizon, counted back from the first forecast day
(period 0). A row describes one SKU on one day of a period by what was known before that
period began, so the model learns exactly what it later has to do. A few demand levels
(recent means, and the usual level of the product's category, which carries young SKUs)
are scaled by calendar effects; one weighted least-squares fit, a single distributed
aggregate, finds the weights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from replenix.functions import calendar

WINDOWS = (7, 28, 91)  # days of the recent means
PRIOR_DAYS = 14  # the category's level counts like this many days of a SKU's own history
LEVELS = ("mean_7", "mean_28", "mean_91", "category_level", "same_weekday")


def period_levels(history: DataFrame, products: DataFrame, start: dt.date, horizon: int) -> DataFrame:
    """Per SKU and period, demand levels known before the period began. Days without sales count as 0."""
    ago = F.datediff(F.lit(start), "date")
    age = history.groupBy("sku_id").agg(F.max(ago).alias("_age"))
    grid = (age.select("sku_id", "_age", F.explode(F.sequence(F.lit(0), F.floor((F.col("_age") - 1) / horizon).cast("int"))).alias("period"))
            .withColumn("known_days", F.col("_age") - F.col("period") * horizon).drop("_age"))
    # A day counts for each period that begins within the longest window after it.
    reach = F.sequence(F.greatest(F.lit(0), F.ceil((ago - max(WINDOWS)) / horizon)).cast("int"), F.floor((ago - 1) / horizon).cast("int"))
    near = (history.where(ago <= F.lit(max(WINDOWS)) + horizon * F.floor((ago - 1) / horizon))
            .select("sku_id", "quantity_sold", ago.alias("_ago"), F.weekday("date").alias("_weekday"), F.explode(reach).alias("period"))
            .withColumn("_ago", F.col("_ago") - F.col("period") * horizon))
    sold = lambda condition: F.sum(F.when(condition, F.col("quantity_sold")).otherwise(0.0))
    sums = near.groupBy("sku_id", "period").agg(*[sold(F.col("_ago") <= w).alias(f"_sum_{w}") for w in WINDOWS],
                                                *[sold((F.col("_ago") <= 28) & (F.col("_weekday") == d)).alias(f"_weekday_{d}") for d in range(7)])
    category = products.where("sku_id is not null").groupBy("sku_id").agg(F.min("category").alias("category"))
    rows = (grid.join(sums, ["sku_id", "period"], "left").join(category, "sku_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("Unknown"))).fillna(0.0))
    days = lambda w: F.least(F.col("known_days"), F.lit(w))
    rows = rows.withColumn("_own", F.col("_sum_28") / days(28))
    usual = rows.groupBy("category", "period").agg(F.avg("_own").alias("category_level"))
    rows = rows.join(usual, ["category", "period"])
    mean = lambda total, n, prior: (total + prior * F.col("category_level")) / (n + prior)
    weekdays = F.array(*[mean(F.col(f"_weekday_{d}"), days(28) / 7, PRIOR_DAYS / 7) for d in range(7)])
    return rows.select("sku_id", "period", "known_days", "category_level", weekdays.alias("weekday_levels"),
                       *[mean(F.col(f"_sum_{w}"), days(w), float(PRIOR_DAYS)).alias(f"mean_{w}") for w in WINDOWS])


def calendar_effects(holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Per date with a holiday or event: ``holiday`` (0 or 1) and ``event``, the listed demand multipliers' product less 1."""
    listed = F.when(F.col("impact") > 0, F.log("impact"))
    impact = events.where("date is not null").groupBy("date", "name").agg(F.min(listed).alias("_log")).groupBy("date").agg(F.sum("_log").alias("_log"))
    free = holidays.where("date is not null").select("date", F.lit(1.0).alias("holiday")).distinct()
    return free.join(impact, "date", "full").select("date", F.coalesce("holiday", F.lit(0.0)).alias("holiday"),
                                                    (F.exp(F.coalesce("_log", F.lit(0.0))) - 1).alias("event"))


def design(daily: DataFrame, products: DataFrame, holidays: DataFrame, events: DataFrame, start: dt.date, horizon: int) -> DataFrame:
    """A row per SKU and day of each period since its first sale, with ``x_`` columns and the ``quantity`` sold (NULL in period 0)."""
    history = daily.where(F.col("date") < F.lit(start)).select("sku_id", "date", "quantity_sold")
    levels = period_levels(history, products, start, horizon)
    ago = F.datediff(F.lit(start), "date")
    sold = (history.groupBy("sku_id", F.ceil(ago / horizon).cast("int").alias("period"))
            .agg(F.map_from_entries(F.collect_list(F.struct("date", "quantity_sold"))).alias("_sold")))
    # A period's sales are joined as one value, and its days unfold last, spread over all cores: only short rows are shuffled.
    spark = daily.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = levels.join(sold, ["sku_id", "period"], "left").repartition(n, "period", "sku_id")
    day = F.date_add(F.lit(start), F.col("_day") - F.col("period") * horizon)
    rows = rows.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))).withColumn("date", day)
    rows = rows.withColumn("quantity_sold", F.col("_sold")[F.col("date")]).drop("_sold")
    rows = rows.join(F.broadcast(calendar_effects(holidays, events)), "date", "left").fillna(0.0, ["holiday", "event"])  # at most one row a day
    rows = rows.withColumn("same_weekday", F.get("weekday_levels", F.weekday("date")))
    flag = lambda condition: condition.cast("double")
    effects = {"holiday": F.col("holiday"), "event": F.col("event"), "payday": flag(calendar.is_payday("date", "late_month")),
               "border_day": flag(calendar.is_border_day("date")), **{f"weekday_{d}": flag(F.weekday("date") == d) for d in range(1, 7)}}
    level = F.col("mean_28")
    return rows.select("sku_id", "date", "period", F.when(F.col("period") > 0, F.coalesce("quantity_sold", F.lit(0.0))).alias("quantity"),
                       (1 / (level + 0.5)).alias("weight"), *[F.col(c).alias(f"x_{c}") for c in LEVELS],
                       *[(level * effect).alias(f"x_{name}") for name, effect in effects.items()])


def forecast(rows: DataFrame) -> DataFrame:
    """``yhat``, never NULL or negative, for each row of period 0, by a model fitted to all earlier periods.

    Without an earlier period, the forecast is the SKU's recent mean. Busy SKUs
    vary more, so their rows weigh less.
    """
    inputs = [c for c in rows.columns if c.startswith("x_")]
    vectors = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    past = vectors.where("period > 0")
    ahead = vectors.where("period = 0")
    if past.isEmpty():
        return ahead.select("sku_id", "date", F.col("x_mean_28").alias("yhat"))
    model = LinearRegression(featuresCol="features", labelCol="quantity", weightCol="weight", predictionCol="yhat", regParam=1e-4, solver="normal").fit(past)
    # Rounded, as sums over differently split input differ in their last digits.
    return model.transform(ahead).select("sku_id", "date", F.round(F.greatest("yhat", F.lit(0.0)), 6).alias("yhat"))
