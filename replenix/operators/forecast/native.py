"""Forecast models and scoring written as plain Spark expressions.

They run over all SKUs in one job with no Python worker. Their inputs are
daily series (one row per SKU and day), whose length per SKU is bounded by
the calendar, so windows partitioned by SKU stay small.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from replenix.functions import rules

FORECAST_COLUMNS = ("sku_id", "model", "date", "yhat", "yhat_lower", "yhat_upper")


def _check_horizon(horizon: int) -> None:
    if horizon <= 0:
        raise ValueError("forecast horizon must be positive")


def forecast_moving_average(recent: DataFrame, as_of: dt.date, horizon: int = 30) -> DataFrame:
    """Flat mean of the last lines with a weekly ripple and a 1.96-sigma band.

    yhat = max(1, trunc(m (1 + 0.1 sin(2 pi i / 7)))), for i = 0..h-1 from the
    day after ``as_of``; upper = max(yhat + 1.96 s, 1.2 yhat); lower =
    max(1, yhat - 1.96 s). No randomness; a missing deviation counts as 0.
    """
    _check_horizon(horizon)
    m = F.coalesce(F.col("mean_demand"), F.lit(0.0))
    s = F.coalesce(F.col("std_demand"), F.lit(0.0))
    steps = recent.select("sku_id", m.alias("_m"), s.alias("_s"),
                          F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i"))
    ripple = F.lit(1.0) + F.lit(0.1) * F.sin(F.lit(2 * math.pi) * F.col("_i") / F.lit(7.0))
    yhat = F.greatest(F.lit(1.0), (F.col("_m") * ripple).try_cast("long").cast("double"))
    return (steps.withColumn("yhat", yhat)
                 .select("sku_id", F.lit("moving_average").alias("model"),
                         F.date_add(F.lit(as_of), F.col("_i") + 1).alias("date"), "yhat",
                         F.greatest(F.lit(1.0), F.col("yhat") - F.lit(1.96) * F.col("_s")).alias("yhat_lower"),
                         F.greatest(F.col("yhat") + F.lit(1.96) * F.col("_s"), F.lit(1.2) * F.col("yhat")).alias("yhat_upper")))


def daily_arrays(daily: DataFrame) -> DataFrame:
    """Per SKU, its days as one array ordered by position from 1, and ``n``, the days from its first to its last.

    A SKU has at most one element per calendar day, so arrays stay small however
    many lines it sells. Days without sales may be missing.
    """
    days = F.array_sort(F.collect_list(F.struct(F.datediff("date", F.lit(dt.date(1970, 1, 1))).alias("t"), F.col("quantity_sold").alias("q"))))
    found = daily.groupBy("sku_id").agg(days.alias("_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    start = F.unix_date("first_date") - 1
    return found.select("sku_id", "last_date", (F.datediff("last_date", "first_date") + 1).alias("n"),
                        F.transform("_days", lambda d: F.struct((d["t"] - start).alias("t"), d["q"].alias("q"))).alias("days"))


def tsb_level(days: Column, n: Column, alpha_d: float = 0.1, alpha_p: float = 0.1) -> Column:
    """Teunter-Syntetos-Babai forecast after the first ``n`` days, NULL without demand: one fold over the days that sold.

    The state is the last such day, the smoothed probability of demand on it and
    the smoothed size. Days in between only let the probability fade.
    """
    keep, weight = 1 - float(alpha_p), float(alpha_d)
    state = lambda t, p, z: F.struct(t.cast("int").alias("t"), p.cast("double").alias("p"), z.cast("double").alias("z"))

    def step(s: Column, day: Column) -> Column:
        first = s["t"] == 0
        faded = s["p"] * F.pow(F.lit(keep), day["t"] - s["t"]) + float(alpha_p)
        return state(day["t"], F.when(first & (day["t"] == 1), 1.0).otherwise(faded),
                     F.when(first, day["q"]).otherwise(s["z"] + weight * (day["q"] - s["z"])))

    sold = F.filter(days, lambda d: (d["t"] <= n) & (d["q"] > 0))
    return F.aggregate(sold, state(F.lit(0), F.lit(0.0), F.lit(0.0)), step,
                       lambda s: F.when(s["t"] > 0, s["p"] * F.pow(F.lit(keep), n - s["t"]) * s["z"]))


def tsb_forecast_level(daily: DataFrame, alpha_d: float = 0.1, alpha_p: float = 0.1, min_days: int = 5) -> DataFrame:
    """``yhat``, the TSB forecast of every coming day, and ``last_date`` for SKUs with at least ``min_days`` days and some demand."""
    level = tsb_level(F.col("days"), F.col("n"), alpha_d, alpha_p)
    return daily_arrays(daily).where(F.col("n") >= min_days).select("sku_id", "last_date", level.alias("yhat")).where("yhat is not null")


def forecast_tsb(daily: DataFrame, horizon: int = 30, alpha_d: float = 0.1, alpha_p: float = 0.1,
                 min_days: int = 5) -> DataFrame:
    """Flat TSB forecast prob * size for SKUs with at least ``min_days`` days and some demand.

    Bounds are 0.8x and 1.2x the forecast; dates start the day after the
    SKU's last sale date.
    """
    _check_horizon(horizon)
    steps = tsb_forecast_level(daily, alpha_d, alpha_p, min_days).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
    return steps.select("sku_id", F.lit("tsb").alias("model"), F.date_add("last_date", F.col("_i")).alias("date"),
                        "yhat", (F.lit(0.8) * F.col("yhat")).alias("yhat_lower"),
                        (F.lit(1.2) * F.col("yhat")).alias("yhat_upper"))


def metric_columns() -> list[Column]:
    """Number of pairs, MAPE over non-zero actuals, RMSE, MAE and bias of ``actual`` and ``predicted``."""
    a, p = F.col("actual"), F.col("predicted")
    return [
        F.count(F.lit(1)).alias("n_pairs"),
        (F.avg(F.when(a != 0, F.abs(a - p) / F.abs(a))) * 100).alias("mape"),
        F.sqrt(F.avg((a - p) * (a - p))).alias("rmse"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg(p - a).alias("bias"),
    ]


def forecast_metrics(actual: DataFrame, predicted: DataFrame, by: Sequence[str] = ("sku_id",),
                     model: str | None = None) -> DataFrame:
    """MAPE (non-zero actuals only), RMSE, MAE, bias and accuracy over aligned non-NULL pairs.

    ``actual`` and ``predicted`` carry (by..., date, value) with value columns
    ``actual`` and ``predicted``.
    """
    pairs = (actual.join(predicted, [*by, "date"])
                   .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))
    out = pairs.groupBy(*by).agg(*metric_columns()).withColumn("accuracy", F.lit(100.0) - F.col("mape"))
    if model is not None:
        out = out.withColumn("model", F.lit(model))
    return out


def seasonal_naive_metrics(daily: DataFrame, start: dt.date, end: dt.date, lag_days: int = 7) -> DataFrame:
    """Score a seasonal-naive forecast (same SKU ``lag_days`` earlier) over [start, end]."""
    act = daily.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "sku_id", "date", F.col("quantity_sold").alias("actual"))
    pred = daily.where(F.col("date").between(F.lit(start - dt.timedelta(days=lag_days)),
                                             F.lit(end - dt.timedelta(days=lag_days)))).select(
        "sku_id", F.date_add("date", lag_days).alias("date"), F.col("quantity_sold").alias("predicted"))
    m = forecast_metrics(act, pred, model="seasonal_naive")
    return m.select("sku_id", "model", "n_pairs", "mape", "rmse", "mae", "bias", "accuracy")


def split_days(n: Column, train_fraction: float = 0.8) -> Column:
    """Training days of a series of ``n`` days on a chronological holdout; the rest are test days."""
    return F.floor(n * F.lit(float(train_fraction))).cast("int")


def holdout_backtest(daily: DataFrame, train_fraction: float = 0.8, alpha_d: float = 0.1, alpha_p: float = 0.1,
                     min_days: int = 5, min_test: int = 2) -> DataFrame:
    """Score TSB on a chronological split of each daily series, whose missing days count as zeros.

    The first trunc(f n) days train the model; its flat forecast is compared
    with every remaining day (zeros included).
    """
    split = daily_arrays(daily).withColumn("n_train", split_days(F.col("n"), train_fraction)).withColumn("n_test", F.col("n") - F.col("n_train"))
    split = split.where((F.col("n_test") >= min_test) & (F.col("n_train") >= min_days))
    scored = split.select("sku_id", "n_train", "n_test", tsb_level(F.col("days"), F.col("n_train"), alpha_d, alpha_p).alias("_p"),
                          F.filter("days", lambda d: d["t"] > F.col("n_train")).alias("_test")).where("_p is not null")
    p, missing = F.col("_p"), F.col("n_test") - F.size("_test")

    def mean(of, on_missing: Column) -> Column:
        """Mean of ``of`` over the test days; those without a row all give ``on_missing``."""
        return F.aggregate("_test", missing * on_missing, lambda total, d: total + of(p - d["q"])) / F.col("n_test")

    relative = F.transform(F.filter("_test", lambda d: d["q"] != 0), lambda d: F.abs(p - d["q"]) / F.abs(d["q"]))
    mape = F.when(F.size(relative) > 0, F.aggregate(relative, F.lit(0.0), lambda total, x: total + x) / F.size(relative) * 100)
    return scored.select("sku_id", F.lit("tsb").alias("model"), "n_train", "n_test", mape.alias("mape"),
                         F.sqrt(mean(lambda e: e * e, p * p)).alias("rmse"), mean(F.abs, F.abs(p)).alias("mae"), mean(lambda e: e, p).alias("bias"),
                         (F.lit(100.0) - mape).alias("accuracy"))


def category_weight_table(spark: SparkSession, weights: Mapping[str, Sequence[float]] = rules.CATEGORY_WEIGHTS,
                          models: Sequence[str] = rules.WEIGHTED_MODELS) -> DataFrame:
    rows = [(cat, m, float(w)) for cat, ws in weights.items() for m, w in zip(models, ws)]
    return spark.createDataFrame(rows, "category string, model string, weight double")


def prior_weights(skus: DataFrame, products: DataFrame, weight_table: DataFrame,
                  default: Sequence[float] = rules.DEFAULT_CATEGORY_WEIGHTS,
                  models: Sequence[str] = rules.WEIGHTED_MODELS) -> DataFrame:
    """Model weights per SKU from its product category, scaled to sum to 1.

    Unknown or NULL categories use ``default``. A non-positive total is an
    error (raised when the result is computed).
    """
    cats = products.groupBy("sku_id").agg(F.first("category", ignorenulls=True).alias("category"))
    defaults = F.create_map(*[x for m, w in zip(models, default) for x in (F.lit(m), F.lit(float(w)))])
    grid = (skus.select("sku_id").distinct().join(cats, "sku_id", "left")
                .select("sku_id", "category", F.explode(F.array(*[F.lit(m) for m in models])).alias("model")))
    j = grid.join(weight_table, ["category", "model"], "left")
    raw = F.coalesce(F.col("weight"), defaults[F.col("model")])
    total = F.sum("_raw").over(Window.partitionBy("sku_id"))
    scaled = F.when(total > 0, F.col("_raw") / total).otherwise(F.raise_error(F.lit("model weights must sum to a positive total")))
    return j.withColumn("_raw", raw).select("sku_id", "model", scaled.cast("double").alias("weight"))


def inverse_mape_weights(candidates: DataFrame, metrics: DataFrame, missing_mape: float = 100.0,
                         eps: float = 1e-6) -> DataFrame:
    """weight proportional to 1 / (MAPE + eps) per SKU; a model without a MAPE counts as ``missing_mape``.

    ``candidates`` lists (sku_id, model) pairs that trained; ``metrics`` holds
    (sku_id, model, mape).
    """
    j = candidates.join(metrics.select("sku_id", "model", "mape"), ["sku_id", "model"], "left")
    mape = F.coalesce(F.col("mape"), F.lit(float(missing_mape)))
    raw = F.lit(1.0) / (mape + F.lit(eps))
    w = Window.partitionBy("sku_id")
    return (j.withColumn("mape", mape).withColumn("_raw", raw)
             .select("sku_id", "model", "mape", (F.col("_raw") / F.sum("_raw").over(w)).alias("weight")))


def blend_forecasts(forecasts: DataFrame, weights: DataFrame | Mapping[str, float] | None = None,
                    model: str = "ensemble") -> DataFrame:
    """Weighted mean of yhat and bounds per SKU and date over the models present, clipped at 0.

    ``weights`` is a mapping model -> weight, a table (model, weight) or
    (sku_id, model, weight), or None for equal weights.
    """
    f = forecasts
    if weights is None:
        f = f.withColumn("_w", F.lit(1.0))
    elif isinstance(weights, Mapping):
        wm = F.create_map(*[x for m, w in weights.items() for x in (F.lit(m), F.lit(float(w)))])
        f = f.withColumn("_w", wm[F.col("model")]).where(F.col("_w").isNotNull())
    else:
        keys = ["sku_id", "model"] if "sku_id" in weights.columns else ["model"]
        f = f.join(weights.select(*keys, F.col("weight").alias("_w")), keys)
    agg = f.groupBy("sku_id", "date").agg(
        *[(F.sum(F.col("_w") * F.col(c)) / F.sum("_w")).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])
    return agg.select("sku_id", F.lit(model).alias("model"), "date",
                      *[F.greatest(F.lit(0.0), F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])


def forecast_wide(forecasts: DataFrame, final: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per SKU and date of ``final``: a column per model plus the final value."""
    wide = forecasts.where(F.col("model").isin(*models)).groupBy("sku_id", "date").pivot("model", list(models)).agg(F.first("yhat"))
    return (final.select("sku_id", "date", F.col("yhat").alias("final"))
                 .join(wide, ["sku_id", "date"], "left")
                 .select("sku_id", "date", *[F.col(m) for m in models], "final"))


def forecast_arrays(forecast: DataFrame) -> DataFrame:
    """Per SKU, date-ordered arrays of dates, values and bounds, with total and mean.

    A forecast holds a bounded horizon per SKU, so each array is small.
    """
    pts = F.sort_array(F.collect_list(F.struct("date", "yhat", "yhat_lower", "yhat_upper")))
    return (forecast.groupBy("sku_id")
                    .agg(pts.alias("_p"), F.sum("yhat").alias("total_demand"), F.avg("yhat").alias("mean_demand"))
                    .select("sku_id", F.col("_p.date").alias("dates"), F.col("_p.yhat").alias("yhat"),
                            F.col("_p.yhat_lower").alias("yhat_lower"), F.col("_p.yhat_upper").alias("yhat_upper"),
                            "total_demand", "mean_demand"))


def model_leaderboard(metrics: DataFrame, target: float = rules.MAPE_TARGET) -> DataFrame:
    """Per model: SKUs scored, mean MAPE, RMSE and bias, and the share under the MAPE target."""
    return metrics.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_skus"), F.avg("mape").alias("mean_mape"), F.avg("rmse").alias("mean_rmse"),
        F.avg("bias").alias("mean_bias"),
        F.try_divide(F.count_if(F.col("mape") < target), F.count("mape")).alias("share_under_target"))
