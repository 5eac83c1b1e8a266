"""End-to-end batch jobs: sales preparation, uploads, validation and replenishment.

Each job writes its outputs under ``out`` (default: a fresh folder for this run
under the session's shared work folder) and returns its main result read
back from storage. Intermediate tables that later steps reuse are written
once and read back, which cuts lineage and means a lost executor recomputes
only from the last written table.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from replenix.functions import rules
from replenix.operators import cleaning, enrich, inventory as inv, quality, series
from replenix.operators.forecast import backtest, fitted, native, shared
from replenix.plans.common import AS_OF, Inputs
from replenix.session import run_dir
from replenix.sources import schemas
from replenix.sources.tables import require_columns, table_path
from replenix.sources.files import export_csv, read_csv_export, read_latest_snapshot, write_snapshot

FEATURES = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("sku_id", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("daily_sku_id_date", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "day_of_week", "week_of_year", "quarter",
                                                   "day_of_year")],
    T.StructField("is_weekend", T.BooleanType()), T.StructField("school_term", T.StringType()),
    T.StructField("quantity_sold", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("time_since_last_sale", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ("lag_1", "lag_7", "lag_14", "lag_30", "rolling_avg", "exchange_rate",
                                                  "price_usd")],
])

UPLOAD_REQUIRED = ("date", "sku_id", "quantity_sold")


class PriceControlViolation(RuntimeError):
    """Strict preparation found prices outside their regulated band."""


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def prepare_sales(spark: SparkSession, root: str, run_date: dt.date = AS_OF, strict: bool = False,
                  auto_correct: bool = True, out: str | None = None) -> DataFrame:
    """Batch preparation: clean, check prices, correct, snapshot, build features, snapshot.

    Sales are cleaned once and stored with both prices. Price violations and
    the compliance report read the uncorrected ones; strict mode fails on any violation
    before anything is written. Snapshots are partitioned by run_date, so a
    same-day rerun replaces them.
    """
    base = _out(spark, out, "prepare_sales")
    i = Inputs(spark, root)
    bands = i.t.price_bands
    if strict and quality.violating_rows(i.sales, bands).limit(1).count() > 0:
        raise PriceControlViolation("prices outside their regulated band; nothing was written")
    enforced = cleaning.enforce_price_bands(i.sales, bands, "auto" if auto_correct else "log")
    write_snapshot(enforced.select(*cleaning.CLEAN_COLUMNS, "price_before"), f"{base}/cleaned_sales", run_date)
    stored = read_latest_snapshot(spark, f"{base}/cleaned_sales")
    uncorrected = stored.withColumn("price", F.col("price_before"))
    write_snapshot(quality.price_violations(uncorrected, bands), f"{base}/price_violations", run_date)
    write_snapshot(quality.compliance_summary(quality.violating_rows(uncorrected, bands)), f"{base}/compliance", run_date)
    write_snapshot(cleaning.price_audit_log(stored), f"{base}/price_audit_log", run_date)
    features = enrich.engineer_features(stored.drop("price_before"), i.t.exchange_rates)
    write_snapshot(features, f"{base}/features", run_date)
    return read_latest_snapshot(spark, f"{base}/features")


def upload_sales(spark: SparkSession, root: str, out: str | None = None, upload: DataFrame | None = None) -> DataFrame:
    """Upload: clean an uploaded sales table, build features and export them as headered CSV.

    The upload needs date, sku_id and quantity_sold; price control is
    skipped. The returned rows are the export read back with its schema.
    """
    i = Inputs(spark, root)
    require_columns(spark.read.parquet(table_path(root, "sales_raw")) if upload is None else upload, UPLOAD_REQUIRED)
    raw = i.t.sales_raw if upload is None else upload
    for c in schemas.SALES_RAW.fieldNames():
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast(schemas.SALES_RAW[c].dataType))
    cleaned = cleaning.clean_sales(raw, i.t.sku_aliases, i.t.holidays)
    features = enrich.engineer_features(cleaned, i.t.exchange_rates)
    path = f"{_out(spark, out, 'upload_sales')}/processed_sales_csv"
    export_csv(features, path)
    return read_csv_export(spark, path, FEATURES)


def validation_findings(i: Inputs, base: str, as_of: dt.date = AS_OF, spike_pattern: str = "MEALIE") -> DataFrame:
    """Fired findings of every sales check, as (section, rule, subject, n_rows, observed, threshold).

    Two passes over the sales: one aggregate feeds all checks of single lines,
    and the lines of the few watched SKUs are stored for the checks that group or rank them.
    """
    bands, sku = i.t.price_bands, F.col("sku_id")
    banded = i.sales.join(bands.select("sku_id", F.lit(True).alias("_banded")).distinct(), "sku_id", "left")
    watched = banded.where(F.col("_banded") | sku.isin(*rules.CRITICAL_SKUS) | sku.contains(spike_pattern))
    watched.select("sku_id", "date", "quantity_sold", "price").write.parquet(f"{base}/watched_lines")
    lines = i.spark.read.parquet(f"{base}/watched_lines")
    current = i.inventory
    f = quality.finding
    zs = quality.check_zero_sales(series.fill_date_gaps(series.daily_demand(lines))).where("fires")
    ex = quality.check_expired_stock(current, i.t.products, as_of).where("fires")
    es = quality.check_essential_stock(current).where("fires")
    sp = (quality.detect_demand_spikes(lines, spike_pattern)
          .agg(F.count(F.lit(1)).alias("_n"), F.first("pooled_median").alias("_m")).where("_n > 0"))
    pv = quality.price_violations(lines, bands)
    return functools.reduce(DataFrame.unionByName, [
        quality.line_findings(i.sales),
        f(zs, "quality_issues", "zero_sales", subject="sku_id", observed="n_zero_days", threshold="threshold"),
        f(ex, "quality_issues", "expired_stock", n_rows="n_expired"),
        f(es, "quality_issues", "essential_stock", n_rows="n_low"),
        f(sp, "anomalies", "demand_spikes", n_rows="_n", observed="_m"),
        f(pv, "policy_violations", "price_violations", subject=F.concat_ws(":", "sku_id", "side"), n_rows="n_rows",
          observed="extreme_price"),
    ])


def validation_report(spark: SparkSession, root: str, strict: bool = False, digest: bool = False,
                      as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """One findings table over the sales data; strict mode raises when anything fired."""
    findings = validation_findings(Inputs(spark, root), _out(spark, out, "validation_report"), as_of)
    if strict and findings.limit(1).count() > 0:
        raise quality.ValidationFailed("validation found problems in the sales data")
    return quality.digest(findings) if digest else findings


def forecast_replenishment(spark: SparkSession, root: str, as_of: dt.date = AS_OF, service_level: float = 0.95,
                           out: str | None = None) -> DataFrame:
    """Raw sales to TSB forecasts, the forecast-driven reorder plan, stock-out alerts and orders.

    One job over all SKUs. The forecast table is written first and read back,
    so the plan, the alerts and the orders reuse it without recomputing it.
    """
    base = _out(spark, out, "forecast_replenishment")
    i = Inputs(spark, root)
    cs = i.sales
    forecast = native.forecast_tsb(series.daily_demand(cs))
    forecast.write.mode("errorifexists").parquet(f"{base}/forecast")
    forecast = spark.read.schema(schemas.FORECAST).parquet(f"{base}/forecast")
    stats = series.demand_stats(cs)
    primary = i.primary
    current = i.inventory
    safety = inv.safety_stock(stats, primary, service_level)
    plan = inv.reorder_plan(current, stats, safety, primary, forecast)
    plan.write.mode("errorifexists").parquet(f"{base}/reorder_plan")
    plan = spark.read.parquet(f"{base}/reorder_plan")
    inv.stockout_alerts(current, forecast, as_of).write.mode("errorifexists").parquet(f"{base}/stockout_alerts")
    orders = (plan.where(F.col("reorder_needed")).groupBy("supplier_name")
                  .agg(F.sort_array(F.collect_list(F.struct("sku_id", "reorder_quantity"))).alias("lines"),
                       F.sum("reorder_quantity").cast("long").alias("total_items")))
    orders.write.mode("errorifexists").parquet(f"{base}/purchase_orders")
    return plan.select(*inv.PLAN_COLUMNS)


MODELS = ("sarima", "trend_seasonal", "tsb", "ensemble")
MEMBERS = MODELS[:3]


def forecast_inputs(spark: SparkSession, i: Inputs, base: str, horizon: int, sku_ids=None) -> tuple[DataFrame, DataFrame]:
    """The SKUs' daily sales and the fitted models' design rows, each stored once for all models."""
    sales = cleaning.select_series(i.sales, sku_ids)
    series.daily_demand(sales).write.parquet(f"{base}/daily")
    daily = spark.read.parquet(f"{base}/daily")
    fitted.trend_seasonal_design(series.fill_date_gaps(daily), sales, i.t.holidays, i.t.exchange_rates, horizon).write.parquet(f"{base}/design")
    return daily, spark.read.parquet(f"{base}/design")


def backtest_models(spark: SparkSession, daily: DataFrame, design: DataFrame, prior: DataFrame, base: str, models=MODELS) -> DataFrame:
    """Scores per SKU and model on the last fifth of its days, all from one stored table of predictions.

    Each member predicts every test day from the training days alone, and the
    ensemble blends those predictions before it is scored. ``prior`` holds the members' weights per SKU.
    """
    split = backtest.split_series(daily)
    wanted = backtest.eligible_models(daily, split)
    wanted.write.parquet(f"{base}/eligible")
    wanted = spark.read.parquet(f"{base}/eligible")
    members = [m for m in MEMBERS if m in models or "ensemble" in models]
    parts = [fitted.holdout_predictions(design, wanted.where(F.col("model") == m), m) for m in members if m != "tsb"]
    if "tsb" in members:
        parts.append(backtest.tsb_predictions(daily, wanted))
    functools.reduce(DataFrame.unionByName, parts).write.parquet(f"{base}/predictions")
    predictions = spark.read.parquet(f"{base}/predictions")
    if "ensemble" in models:
        blended = native.blend_forecasts(predictions.where("status = 'ok'"), prior).withColumn("status", F.lit("ok"))
        predictions = predictions.unionByName(blended)
    return backtest.score_predictions(predictions, daily, wanted.where(F.col("model").isin(*models)))


def _prior(spark: SparkSession, i: Inputs, daily: DataFrame) -> DataFrame:
    return native.prior_weights(daily.select("sku_id").distinct(), i.t.products, native.category_weight_table(spark))


def forecast_backtest_all_models(spark: SparkSession, root: str, models=MODELS, out: str | None = None) -> DataFrame:
    """Holdout scores per SKU of every forecast model and their ensemble, side by side on the same split."""
    base = _out(spark, out, "backtest")
    i = Inputs(spark, root)
    daily, design = forecast_inputs(spark, i, base, horizon=1)
    return backtest_models(spark, daily, design, _prior(spark, i, daily), base, models)


def forecast_demand_tables(spark: SparkSession, root: str, models=MODELS, horizon: int = 30,
                           weighting: str = "prior", sku_ids=None, out: str | None = None):
    """Run one or all of sarima, trend_seasonal, tsb and ensemble over every SKU.

    Returns (forecasts, metrics): the long forecast table, and the scores of
    :func:`backtest_models` per SKU and model. The ensemble blends the other models present
    per SKU, weighted by category priors or by inverse holdout MAPE. Its scores always use the priors: weights
    drawn from the test days would flatter it.
    """
    models = (models,) if isinstance(models, str) else tuple(models)
    unknown = [m for m in models if m not in MODELS]
    if unknown:
        raise ValueError(f"unknown models: {unknown}")
    if weighting not in ("inverse_mape", "prior"):
        raise ValueError(f"unknown weighting {weighting!r}")
    base = _out(spark, out, "forecast_demand")
    i = Inputs(spark, root)
    daily, design = forecast_inputs(spark, i, base, horizon, sku_ids)
    prior = _prior(spark, i, daily)
    backtest_models(spark, daily, design, prior, base, models + (MEMBERS if "ensemble" in models else ())).write.parquet(f"{base}/metrics")
    metrics = spark.read.parquet(f"{base}/metrics")
    dense = design.where("not is_future").select("sku_id", "date", F.col("y").alias("quantity_sold"))
    run = {"sarima": lambda: fitted.forecast_sarima(dense, horizon), "trend_seasonal": lambda: fitted.forecast_trend_seasonal(design),
           "tsb": lambda: native.forecast_tsb(daily, horizon).withColumn("status", F.lit("ok"))}
    parts = [run[m]().select(*native.FORECAST_COLUMNS, "status") for m in MEMBERS if m in models or "ensemble" in models]
    functools.reduce(DataFrame.unionByName, parts).where("date is not null").write.parquet(f"{base}/members")
    forecasts = spark.read.parquet(f"{base}/members")
    if "ensemble" in models:
        fit = forecasts.where("status = 'ok'")  # a stand-in for a model that couldn't be fitted isn't blended as that model
        weights = prior if weighting == "prior" else native.inverse_mape_weights(fit.select("sku_id", "model").distinct(), metrics)
        blended = native.blend_forecasts(fit, weights.select("sku_id", "model", "weight"))
        forecasts = forecasts.unionByName(blended.withColumn("status", F.lit("ok")))
    forecasts.where(F.col("model").isin(*models)).write.parquet(f"{base}/forecasts")
    return spark.read.parquet(f"{base}/forecasts"), metrics.where(F.col("model").isin(*models))


def forecast_demand(spark: SparkSession, root: str, models=MODELS, horizon: int = 30) -> DataFrame:
    """Forecasts of the chosen models (all four by default), each with its model's holdout scores for the SKU.

    ``status`` tells which forecasts stand in for a model that a short series couldn't feed.
    """
    forecasts, metrics = forecast_demand_tables(spark, root, models, horizon)
    return forecasts.join(metrics.select("sku_id", "model", "mape", "rmse", "bias"), ["sku_id", "model"], "left")


def forecast_global_model(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 12, 1), horizon: int = 31,
                          out: str | None = None) -> DataFrame:
    """Forecasts of one model for all SKUs, for ``horizon`` days from ``start``, beside what was sold on them.

    The model sees sales before ``start`` only. Its design rows are written once, for learning and forecasting.
    """
    base = _out(spark, out, "forecast_global_model")
    i = Inputs(spark, root)
    series.daily_demand(i.sales).write.parquet(f"{base}/daily")
    daily = spark.read.parquet(f"{base}/daily")
    shared.design(daily, i.t.products, i.t.holidays, i.t.calendar_events, start, horizon).write.parquet(f"{base}/design")
    forecast = shared.forecast(spark.read.parquet(f"{base}/design"))
    sold = daily.select("sku_id", "date", F.col("quantity_sold").alias("actual"))
    return forecast.join(sold, ["sku_id", "date"], "left").fillna(0.0, ["actual"])
