"""Jobs over a folder of store tables: one function per query, ``(spark, root) -> DataFrame``.

Each job reads the Parquet tables under ``root`` with explicit schemas and
composes the operators; parameters carry the store's defaults and can be
overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from replenix.functions import calendar, parsing, rules
from replenix.operators import cleaning, enrich, inventory as inv, quality, reports, series
from replenix.operators.forecast import fitted, native
from replenix.plans.common import AS_OF, Inputs
from replenix.sources.tables import require_columns, table_path

# --- cleaning ----------------------------------------------------------------------------------


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised sales lines with calendar and holiday flags."""
    return Inputs(spark, root).sales


def normalize_prices(spark: SparkSession, root: str, fill: float = 0.0) -> DataFrame:
    """Raw price text next to its parsed value, for every line."""
    raw = Inputs(spark, root).t.sales_raw
    return raw.select("record_id", F.col("price").alias("price_text"),
                      parsing.parse_price(F.col("price"), fill).alias("price"))


def normalize_skus(spark: SparkSession, root: str) -> DataFrame:
    """Each raw SKU text with its canonical id and the lines carrying it."""
    t = Inputs(spark, root).t
    return cleaning.sku_mapping(t.sales_raw, t.sku_aliases)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale-date text, its parsed date and whether it parsed."""
    raw = Inputs(spark, root).t.sales_raw
    d = parsing.parse_date(F.col("date"), parsing.SALES_DATE_FORMATS)
    return raw.select("record_id", F.col("date").alias("date_text"), d.alias("date"),
                      d.isNotNull().alias("valid"))


def clean_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose quantity is numeric, with the quantity as a double."""
    raw = Inputs(spark, root).t.sales_raw
    return cleaning.clean_quantities(raw.select("record_id", "quantity_sold"))


def calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    """Both payday rules and the border-day flag per cleaned line."""
    cs = Inputs(spark, root).sales
    return cs.select("record_id", "date", "is_payday",
                     calendar.is_payday(F.col("date"), "late_month").alias("is_payday_late_month"),
                     "is_border_day")


def date_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, month-based school term and the SKU-day key per cleaned line."""
    cs = Inputs(spark, root).sales.where(F.col("sku_id").isNotNull())
    return cleaning.date_features(cs).select(
        "record_id", "sku_id", "date", "year", "month", "day", "day_of_week", "week_of_year", "quarter",
        "day_of_year", "is_weekend", "school_term", "daily_sku_id_date")


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Holiday flag of each cleaned line; the row count never changes."""
    cs = Inputs(spark, root).sales
    return cs.select("record_id", "date", "is_public_holiday")


def enforce_price_bands(spark: SparkSession, root: str, mode: str = "auto") -> DataFrame:
    """Prices of banded SKUs corrected into their regulated band."""
    i = Inputs(spark, root)
    return cleaning.enforce_price_bands(i.sales, i.t.price_bands, mode).select(
        "record_id", "sku_id", "date", "price_before", "price")


def price_audit_log(spark: SparkSession, root: str, mode: str = "auto") -> DataFrame:
    """Lines whose price the band enforcement changed, and how."""
    i = Inputs(spark, root)
    return cleaning.price_audit_log(cleaning.enforce_price_bands(i.sales, i.t.price_bands, mode))


def classify_skus(spark: SparkSession, root: str, default_horizon: int = rules.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Product class and forecast horizon of every sold SKU."""
    skus = Inputs(spark, root).sales.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    return cleaning.classify_skus(skus, default_horizon)


SELECTED_SKUS = ("MEALIE_ROLLER_5KG", " SALT_IODISED_500G ", "NO_SUCH_SKU")


def select_series(spark: SparkSession, root: str, sku_ids: Sequence[str] | None = SELECTED_SKUS) -> DataFrame:
    """Cleaned lines of the requested SKUs."""
    cs = Inputs(spark, root).sales
    return cleaning.select_series(cs, sku_ids).select("record_id", "date", "sku_id", "quantity_sold", "price")


# --- enrichment --------------------------------------------------------------------------------


def holiday_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sales dates within a day of a holiday, with its name, offset and impact."""
    i = Inputs(spark, root)
    return enrich.holiday_windows(i.sales.select("date"), i.t.holidays)


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned line's price converted with its month's exchange rate."""
    i = Inputs(spark, root)
    return enrich.convert_currency(i.sales, i.t.exchange_rates).select(
        "record_id", "date", "price", "exchange_rate", "price_usd")


def label_terms(spark: SparkSession, root: str) -> DataFrame:
    """School-term label of each sales date."""
    i = Inputs(spark, root)
    return enrich.label_terms(i.sales, enrich.default_terms(spark))


def join_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with the SKU's current inventory state attached."""
    i = Inputs(spark, root)
    j = enrich.join_inventory(i.sales.select("record_id", "date", "sku_id", "quantity_sold", "sku_name"), i.inventory)
    return j.select("record_id", "date", "sku_id", "quantity_sold", "sku_name", "sku_name_inv", "current_stock",
                    "min_stock_level", "supplier_lead_time", "expiry_date", "last_restock_date",
                    "days_since_restock")


def demand_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Event, peak-month and weekend demand factors of each cleaned line."""
    i = Inputs(spark, root)
    return enrich.demand_drivers(i.sales, i.t.calendar_events, i.t.products).select(
        "record_id", "date", "sku_id", "event_impact", "peak_factor", "weekday_factor", "demand_factor")


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table per cleaned line."""
    i = Inputs(spark, root)
    return enrich.engineer_features(i.sales, i.t.exchange_rates)


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The forecasting feature set per cleaned line."""
    i = Inputs(spark, root)
    return enrich.model_features(i.sales, i.t.exchange_rates, enrich.default_terms(spark))


# --- series --------------------------------------------------------------------------------------


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per SKU and day."""
    return series.daily_demand(Inputs(spark, root).sales)


def total_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Store-wide units per day."""
    return series.total_daily_demand(Inputs(spark, root).sales)


def fill_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily series per SKU, missing days as zero."""
    return series.fill_date_gaps(series.daily_demand(Inputs(spark, root).sales))


def demand_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand per line and deviation of daily demand per SKU."""
    return series.demand_stats(Inputs(spark, root).sales)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sold 1, 7, 14 and 30 lines earlier in each SKU's series."""
    return series.lag_features(Inputs(spark, root).sales)


def time_since_last_sale(spark: SparkSession, root: str) -> DataFrame:
    """Days since the previous sales line of the same SKU."""
    return series.time_since_last_sale(Inputs(spark, root).sales)


def rolling_stats(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Trailing n-line mean and sample deviation of quantity per SKU."""
    return series.rolling_stats(Inputs(spark, root).sales, n)


def recent_demand(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Mean and deviation of each SKU's last n sales lines, with its first line's name."""
    return series.recent_demand(Inputs(spark, root).sales, n)


def zscore_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """SKU-days whose demand lies more than ``threshold`` deviations from the SKU's mean."""
    return series.zscore_anomalies(series.daily_demand(Inputs(spark, root).sales), threshold)


def seasonal_indices(spark: SparkSession, root: str, period: int = 7) -> DataFrame:
    """Weekly seasonal index per SKU and position, from ratios to a centred moving average."""
    dense = series.fill_date_gaps(series.daily_demand(Inputs(spark, root).sales))
    return series.seasonal_indices(dense, period)


def available_skus(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (sku_id, sku_name) pairs of the cleaned sales."""
    return reports.available_skus(Inputs(spark, root).sales)


# --- quality -----------------------------------------------------------------------------------


def check_contract(spark: SparkSession, root: str, kind: str = "sales", quarantine: str | None = None) -> DataFrame:
    """Validity and broken rules of each cleaned line against the sales contract.

    Schema problems raise before any data is read. Rejected lines are written
    to their own quarantine table (under ``quarantine``, default a fresh
    folder of this run) and the checked rows are returned.
    """
    from replenix.session import run_dir
    require_columns(spark.read.parquet(table_path(root, "sales_raw")), ("date", "sku_id", "quantity_sold", "price"))
    checked = quality.check_contract(Inputs(spark, root).sales, kind)
    _, rejected = quality.split_valid(checked)
    rejected.write.mode("errorifexists").parquet(quarantine or f"{run_dir(spark, 'check_contract')}/rejected_sales")
    return checked.select("record_id", "valid", "reasons")


def check_forecast_input(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: bad daily values and the forecast models its series can feed."""
    return quality.check_forecast_input(series.daily_demand(Inputs(spark, root).sales))


def check_price_ceiling(spark: SparkSession, root: str, limit: float = 100.0) -> DataFrame:
    """Prices above a ceiling, a sign of local currency entered as dollars."""
    return quality.check_price_ceiling(Inputs(spark, root).sales, limit)


def check_month_end_uplift(spark: SparkSession, root: str, factor: float = 1.2) -> DataFrame:
    """Whether month-end lines sell ``factor`` times the average line."""
    return quality.check_month_end_uplift(Inputs(spark, root).sales, factor)


def check_holiday_uplift(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Whether holiday lines sell ``factor`` times the average line."""
    return quality.check_holiday_uplift(Inputs(spark, root).sales, factor)


def check_zero_sales(spark: SparkSession, root: str, skus: Sequence[str] = rules.CRITICAL_SKUS,
                     limit: int = 3) -> DataFrame:
    """Critical SKUs with more than ``limit`` zero-sales days in their gap-filled series."""
    dense = series.fill_date_gaps(series.daily_demand(Inputs(spark, root).sales))
    return quality.check_zero_sales(dense, skus, limit)


def check_expired_stock(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Perishable SKUs whose stock expires on or before ``as_of``."""
    i = Inputs(spark, root)
    return quality.check_expired_stock(i.inventory, i.t.products, as_of)


def check_essential_stock(spark: SparkSession, root: str) -> DataFrame:
    """Essential SKUs whose stock fell below the floor."""
    return quality.check_essential_stock(Inputs(spark, root).inventory)


def detect_demand_spikes(spark: SparkSession, root: str, pattern: str = "MEALIE", factor: float = 3.0) -> DataFrame:
    """Dates with a matching line above ``factor`` times the pooled median quantity."""
    return quality.detect_demand_spikes(Inputs(spark, root).sales, pattern, factor)


def check_seasonal_demand(spark: SparkSession, root: str, sku: str = "PREPAID_POWER_20") -> DataFrame:
    """A winter-peak SKU's peak-month demand against the all-SKU average line."""
    return quality.check_seasonal_demand(Inputs(spark, root).sales, sku)


def price_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per banded SKU and side: violations of the regulated price band."""
    i = Inputs(spark, root)
    return quality.price_violations(i.sales, i.t.price_bands)


def compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: count, highest price and first date of band violations."""
    i = Inputs(spark, root)
    return quality.compliance_summary(quality.violating_rows(i.sales, i.t.price_bands))


# --- inventory ---------------------------------------------------------------------------------


def normalize_inventory_dates(spark: SparkSession, root: str) -> DataFrame:
    """Inventory date text parsed (ISO or month first), failures kept as NULL and flagged."""
    loads = Inputs(spark, root).t.inventory
    return inv.normalize_inventory_dates(loads).select("sku_id", "loaded_at", "expiry_date", "last_restock_date",
                                                       "expiry_valid", "restock_valid")


def primary_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's primary supplier with parsed lead time and minimum order quantity."""
    return Inputs(spark, root).primary


def reorder_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """What to reorder, how much and from whom, for every current inventory SKU."""
    return Inputs(spark, root).recommendations().select(*inv.REC_COLUMNS)


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock, critical, low-stock and reorder-point alerts per SKU."""
    return inv.stock_alerts(Inputs(spark, root).recommendations())


def top_alerts(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most urgent stock alerts."""
    return inv.top_alerts(inv.stock_alerts(Inputs(spark, root).recommendations()), k)


def purchase_orders(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    unit_cost: float = rules.UNIT_COST) -> DataFrame:
    """One purchase order per supplier for the SKUs that need a reorder; none needing one is an error."""
    recs = Inputs(spark, root).recommendations()
    if recs.where(F.col("reorder_needed")).limit(1).count() == 0:
        raise ValueError("no SKU needs a reorder, so there is nothing to order")
    return inv.purchase_orders(recs, as_of, unit_cost)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard: units sold, stock value, alerts, SKUs and reorders needed."""
    i = Inputs(spark, root)
    recs = i.recommendations()
    return reports.dashboard_kpis(i.sales, i.inventory, recs, inv.stock_alerts(recs))


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary: items, stock value, items needing reorder, critical items."""
    i = Inputs(spark, root)
    return reports.inventory_summary(i.inventory, i.recommendations())


def stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Current SKU count and total stock per product category."""
    i = Inputs(spark, root)
    return reports.stock_by_category(i.inventory, i.t.products)


def reorder_overview(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts and totals over the reorder recommendations."""
    return reports.reorder_overview(Inputs(spark, root).recommendations())


def reorder_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Total reorder quantity per supplier over SKUs that need a reorder."""
    return reports.reorder_by_supplier(Inputs(spark, root).recommendations())


def supply_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of days of supply across SKUs."""
    return reports.supply_histogram(Inputs(spark, root).recommendations(), bins)


def filter_recommendations(spark: SparkSession, root: str, only_needed: bool = True, supplier: str | None = None,
                           min_days: int = 2) -> DataFrame:
    """Report view of the recommendations filtered by need, supplier and days of supply."""
    return reports.filter_recommendations(Inputs(spark, root).recommendations(), only_needed, supplier, min_days)


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: stock turnover, demand variability and stock status."""
    i = Inputs(spark, root)
    cs = i.sales
    return reports.inventory_kpis(i.recommendations(), cs, series.daily_demand(cs))


def inventory_status_overview(spark: SparkSession, root: str) -> DataFrame:
    """Stock status counts with their share, and the share of SKUs without stock."""
    i = Inputs(spark, root)
    cs = i.sales
    recs = i.recommendations()
    return reports.inventory_status_overview(reports.inventory_kpis(recs, cs, series.daily_demand(cs)), recs)


def safety_stock(spark: SparkSession, root: str, service_level: float = 0.95) -> DataFrame:
    """Safety stock per SKU from daily demand variability and supplier lead time."""
    i = Inputs(spark, root)
    return inv.safety_stock(series.demand_stats(i.sales), i.primary, service_level)




# --- reports -----------------------------------------------------------------------------------


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the raw sales upload: rows, missing and blank values, distinct values, duplicates."""
    return reports.profile_table(Inputs(spark, root).t.sales_raw)


def sales_summary(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 7, 1),
                  end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per SKU units, revenue and unit growth against the preceding period of equal length."""
    return reports.sales_summary(Inputs(spark, root).sales, start, end)


def sales_trend(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 1),
                end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Units and revenue per bucket whose width depends on the span."""
    return reports.sales_trend(Inputs(spark, root).sales, start, end)


def supplier_lead_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and month: mean delivery lead time and its change from the month before."""
    return reports.supplier_lead_time_drift(Inputs(spark, root).t.deliveries)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: on-time and fill rates, quality issues, lead time and price stability."""
    return reports.supplier_scorecard(Inputs(spark, root).t.deliveries)


# --- native forecasts --------------------------------------------------------------------------


def _tsb(i: Inputs, horizon: int = 30) -> DataFrame:
    return native.forecast_tsb(series.daily_demand(i.sales), horizon)


def _moving_average(i: Inputs, as_of: dt.date = AS_OF, horizon: int = 30) -> DataFrame:
    return native.forecast_moving_average(series.recent_demand(i.sales, 30), as_of, horizon)


def forecast_moving_average(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon: int = 30) -> DataFrame:
    """30-day forecast per SKU from its last 30 lines' mean and deviation, with a weekly ripple."""
    return _moving_average(Inputs(spark, root), as_of, horizon)


def forecast_tsb(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Croston-TSB forecast per SKU for intermittent demand."""
    return _tsb(Inputs(spark, root), horizon)


def forecast_metrics(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 12, 1),
                     end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Accuracy of a seasonal-naive (one week earlier) forecast per SKU."""
    return native.seasonal_naive_metrics(series.daily_demand(Inputs(spark, root).sales), start, end)


def holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """TSB scored per SKU on a chronological 80/20 holdout of its daily series."""
    return native.holdout_backtest(series.daily_demand(Inputs(spark, root).sales))


def prior_weights(spark: SparkSession, root: str) -> DataFrame:
    """Prior ensemble weights per SKU and model from the product category."""
    i = Inputs(spark, root)
    skus = i.sales.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    return native.prior_weights(skus, i.t.products, native.category_weight_table(spark))


def inverse_mape_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU, weights of the models that trained, inversely proportional to MAPE."""
    i = Inputs(spark, root)
    daily = series.daily_demand(i.sales)
    skus = daily.select("sku_id").distinct()
    tsb_skus = native.forecast_tsb(daily).select("sku_id").distinct()
    candidates = (skus.select("sku_id", F.lit("seasonal_naive").alias("model"))
                      .unionByName(tsb_skus.select("sku_id", F.lit("tsb").alias("model"))))
    metrics = (native.seasonal_naive_metrics(daily, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
                     .select("sku_id", "model", "mape")
                     .unionByName(native.holdout_backtest(daily).select("sku_id", "model", "mape")))
    return native.inverse_mape_weights(candidates, metrics)


def blend_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight ensemble of the TSB and moving-average forecasts."""
    i = Inputs(spark, root)
    both = _tsb(i).unionByName(_moving_average(i))
    return native.blend_forecasts(both, {"tsb": 0.5, "moving_average": 0.5})


def forecast_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per SKU and date with each model's value and the blended value."""
    i = Inputs(spark, root)
    both = _tsb(i).unionByName(_moving_average(i))
    final = native.blend_forecasts(both, {"tsb": 0.5, "moving_average": 0.5})
    return native.forecast_wide(both, final, ["tsb", "moving_average"])


def forecast_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU, date-ordered forecast arrays with total and mean demand."""
    return native.forecast_arrays(_tsb(Inputs(spark, root)))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per model: mean error figures and the share of SKUs under the MAPE target."""
    i = Inputs(spark, root)
    daily = series.daily_demand(i.sales)
    m = native.seasonal_naive_metrics(daily, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
    b = native.holdout_backtest(daily)
    cols = ["model", "mape", "rmse", "bias"]
    return native.model_leaderboard(m.select(*cols).unionByName(b.select(*cols)))


def horizon_demand(spark: SparkSession, root: str) -> DataFrame:
    """Forecast demand over each SKU's supplier lead time (7 days without a supplier)."""
    i = Inputs(spark, root)
    f = _tsb(i)
    return inv.horizon_demand(f, inv.lead_time_days(f, i.primary))


def reorder_plan(spark: SparkSession, root: str, service_level: float = 0.95) -> DataFrame:
    """Forecast-driven reorder plan from TSB forecasts."""
    i = Inputs(spark, root)
    cs = i.sales
    stats = series.demand_stats(cs)
    primary = i.primary
    safety = inv.safety_stock(stats, primary, service_level)
    forecast = native.forecast_tsb(series.daily_demand(cs))
    return inv.reorder_plan(i.inventory, stats, safety, primary, forecast)


def stockout_alerts(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 3,
                    bound: str = "yhat_lower") -> DataFrame:
    """Low Stock alerts where stock will not cover the next days' forecast demand."""
    i = Inputs(spark, root)
    return inv.stockout_alerts(i.inventory, _tsb(i), as_of, days, bound)


# --- fitted forecasts --------------------------------------------------------------------------


def _dense(i: Inputs) -> DataFrame:
    return series.fill_date_gaps(series.daily_demand(i.sales))


def stationarity_test(spark: SparkSession, root: str) -> DataFrame:
    """ADF test per SKU deciding the differencing order of its daily series."""
    return fitted.stationarity_test(_dense(Inputs(spark, root)))


def forecast_sarima(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Seasonal ARIMA forecasts per SKU, d chosen by the ADF test, with in-sample metrics."""
    return fitted.forecast_sarima(_dense(Inputs(spark, root)), horizon)


def forecast_trend_seasonal(spark: SparkSession, root: str, horizon: int = 30,
                            mode: str = "multiplicative") -> DataFrame:
    """Trend-and-seasonality forecasts per SKU with holiday, payday and price regressors."""
    i = Inputs(spark, root)
    design = fitted.trend_seasonal_design(_dense(i), i.sales, i.t.holidays, i.t.exchange_rates, horizon)
    return fitted.forecast_trend_seasonal(design, mode)


def compare_reorder_policies(spark: SparkSession, root: str, service_level: float = 0.95) -> DataFrame:
    """Rule-of-thumb recommendations beside the forecast-driven plan, per SKU in both.

    Shows where the two policies disagree on whether to reorder and by how
    much (plan quantity minus rule quantity).
    """
    rule = reorder_recommendations(spark, root).select(
        "sku_id", F.col("reorder_needed").alias("rule_reorder_needed"), F.col("reorder_quantity").alias("rule_quantity"))
    plan = reorder_plan(spark, root, service_level).select(
        "sku_id", F.col("reorder_needed").alias("plan_reorder_needed"), F.col("reorder_quantity").alias("plan_quantity"))
    return (rule.join(plan, "sku_id")
                .withColumn("quantity_gap", F.col("plan_quantity") - F.col("rule_quantity"))
                .withColumn("agree", F.col("rule_reorder_needed") == F.col("plan_reorder_needed")))
