"""Cleaning of point-of-sale lines and row-level rules.

All operators here are narrow: they project and filter the fact table and
join it only to small rule tables (aliases, holidays, price bands). Spark's
planner broadcasts those sides when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise, so the fact table is never shuffled for cleaning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from replenix.functions import calendar, parsing, rules

CLEAN_COLUMNS = (
    "record_id", "date", "sku_id", "sku_name", "quantity_sold", "price",
    "category", "promotion_flag", "is_payday", "is_border_day", "is_public_holiday",
)


def normalize_prices(df: DataFrame, fill: float | None = 0.0, column: str = "price") -> DataFrame:
    """Parse the price text column in place (no-op without a price column)."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parsing.parse_price(F.col(column), fill))


def _alias_lookup(aliases: DataFrame) -> DataFrame:
    # One target per alias even if the alias table repeats a key.
    return aliases.groupBy("alias").agg(F.min("sku_id").alias("_alias_sku"))


def normalize_skus(df: DataFrame, aliases: DataFrame, column: str = "sku_id", case: str = "upper") -> DataFrame:
    """Canonical SKU ids: lower-case (no trimming), replace whole-value aliases, upper-case.

    ``case='lower'`` leaves the lower-cased form, as older uploads expected.
    """
    lookup = _alias_lookup(aliases)
    lowered = F.lower(F.col(column))
    joined = df.join(lookup, lowered == lookup["alias"], "left")
    value = F.coalesce(F.col("_alias_sku"), F.lower(df[column]))
    value = F.upper(value) if case == "upper" else F.lower(value)
    return joined.withColumn(column, value).drop("alias", "_alias_sku")


def sku_mapping(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct raw SKU text with its canonical id and row count.

    Counts first (partial aggregation, so a hot SKU costs nothing extra), then
    maps the small distinct set through the aliases.
    """
    counts = (raw.where(F.col("sku_id").isNotNull())
              .groupBy(F.col("sku_id").alias("sku_raw"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    mapped = normalize_skus(counts.withColumn("sku_id", F.col("sku_raw")), aliases)
    return mapped.select("sku_raw", "sku_id", "n_rows")


def normalize_dates(df: DataFrame, cols: Iterable[str] | None = None,
                    formats=parsing.SALES_DATE_FORMATS, drop: bool = True) -> DataFrame:
    """Parse date text columns with the given formats, in order.

    ``drop=True`` (sales) removes rows whose first column fails; ``drop=False``
    (inventory) keeps them with NULL. With ``cols=None`` every column whose
    name contains ``date`` is parsed.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if "date" in c]
    for c in cols:
        df = df.withColumn(c, parsing.parse_date(F.col(c), formats))
    if drop and cols:
        df = df.where(F.col(cols[0]).isNotNull())
    return df


def clean_quantities(df: DataFrame, column: str = "quantity_sold") -> DataFrame:
    """Keep rows whose quantity is a plain number, as a double; negatives stay."""
    return df.withColumn(column, parsing.parse_quantity(F.col(column))).where(F.col(column).isNotNull())


def calendar_flags(df: DataFrame, payday: str = "late_friday", date: str = "date") -> DataFrame:
    """Add is_payday (by the chosen rule) and is_border_day."""
    return (df.withColumn("is_payday", calendar.is_payday(F.col(date), payday))
              .withColumn("is_border_day", calendar.is_border_day(F.col(date))))


def flag_holidays(df: DataFrame, holidays: DataFrame, flag: str = "is_public_holiday", date: str = "date") -> DataFrame:
    """Flag rows dated on a holiday. Distinct dates keep the row count unchanged."""
    days = holidays.select(F.col("date").alias("_holiday")).distinct()
    return (df.join(days, F.col(date) == days["_holiday"], "left")
              .withColumn(flag, F.col("_holiday").isNotNull())
              .drop("_holiday"))


def clean_sales(raw: DataFrame, aliases: DataFrame, holidays: DataFrame,
                payday: str = "late_friday", extra: Iterable[str] = ()) -> DataFrame:
    """Typed, normalised sales lines with calendar and holiday flags.

    Prices, SKU ids, dates, payday/border flags, holidays, then quantities, in
    that order. Repeated lines stay (no de-duplication). ``extra`` names raw
    columns to carry along (for example ``received_at`` for streams).
    """
    keep = list(dict.fromkeys(["record_id", "date", "sku_id", "sku_name", "quantity_sold", "price",
                               "category", "promotion_flag", *extra]))
    df = raw.select(*[c for c in keep if c in raw.columns])
    df = normalize_prices(df)
    df = normalize_skus(df, aliases)
    df = normalize_dates(df, ["date"])
    df = df.withColumn("promotion_flag", parsing.parse_flag(F.col("promotion_flag")))
    df = calendar_flags(df, payday)
    df = flag_holidays(df, holidays)
    df = clean_quantities(df)
    return df.select(*CLEAN_COLUMNS, *[c for c in extra if c not in CLEAN_COLUMNS])


def date_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Calendar parts, month-based school term and the SKU-day key."""
    d = F.col(date)
    return (df.withColumn("year", F.year(d))
              .withColumn("month", F.month(d))
              .withColumn("day", F.dayofmonth(d))
              .withColumn("day_of_week", F.weekday(d))
              .withColumn("week_of_year", F.weekofyear(d))
              .withColumn("quarter", F.quarter(d))
              .withColumn("day_of_year", F.dayofyear(d))
              .withColumn("is_weekend", calendar.is_weekend(d))
              .withColumn("school_term", calendar.school_term_by_month(d))
              .withColumn("daily_sku_id_date", F.concat_ws("_", F.col("sku_id"), F.date_format(d, "yyyyMMdd"))))


def classify_skus(skus: DataFrame, default_horizon: int = rules.DEFAULT_HORIZON_DAYS,
                  staples=rules.STAPLE_KEYWORDS, seasonal=rules.SEASONAL_KEYWORDS) -> DataFrame:
    """Product class by keywords in the lower-cased id (first match wins) and its horizon."""
    low = F.lower(F.col("sku_id"))

    def any_of(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        return cond

    cls = F.when(any_of(staples), F.lit("staples")).when(any_of(seasonal), F.lit("seasonal")).otherwise(F.lit("default"))
    horizon = F.lit(int(default_horizon))
    for name, days in rules.CLASS_HORIZON_DAYS.items():
        horizon = F.when(F.col("product_class") == name, F.lit(int(days))).otherwise(horizon)
    return skus.withColumn("product_class", cls).withColumn("horizon_days", horizon.cast("int"))


def select_series(sales: DataFrame, sku_ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Rows of the requested SKUs (entries trimmed, exact match); all rows without a list."""
    if sku_ids is None:
        return sales
    if isinstance(sku_ids, DataFrame):
        wanted = sku_ids.select(F.trim(F.col(sku_ids.columns[0])).alias("sku_id")).distinct()
        return sales.join(wanted, "sku_id", "left_semi")
    wanted = sorted({s.strip() for s in sku_ids if s is not None})
    return sales.where(F.col("sku_id").isin(*wanted))


def enforce_price_bands(df: DataFrame, bands: DataFrame, mode: str = "auto") -> DataFrame:
    """Correct prices of banded SKUs strictly outside [min_price, max_price].

    ``auto`` clamps to the nearer bound, ``null`` sets NULL, ``log`` leaves the
    price. NULL prices and SKUs without a band are untouched. The original
    price is kept as ``price_before``.
    """
    if mode not in ("auto", "null", "log"):
        raise ValueError(f"unknown correction mode {mode!r}")
    b = bands.select(F.col("sku_id").alias("_band_sku"), F.col("min_price").alias("_min"),
                     F.col("max_price").alias("_max"))
    j = df.join(b, df["sku_id"] == b["_band_sku"], "left")
    p = F.col("price")
    below = p < F.col("_min")
    above = p > F.col("_max")
    if mode == "auto":
        fixed = F.when(below, F.col("_min")).when(above, F.col("_max")).otherwise(p)
    elif mode == "null":
        fixed = F.when(below | above, F.lit(None).cast("double")).otherwise(p)
    else:
        fixed = p
    return (j.withColumn("price_before", p)
             .withColumn("price", fixed)
             .drop("_band_sku", "_min", "_max"))


def price_audit_log(enforced: DataFrame) -> DataFrame:
    """Rows whose price the band enforcement changed (NULL-safe), with the action.

    Works on the output of :func:`enforce_price_bands`, which keeps both
    prices in the same row, so no join (and no key ambiguity) is needed.
    """
    changed = enforced.where(~F.col("price_before").eqNullSafe(F.col("price")))
    action = (F.when(F.col("price").isNull(), F.lit("NULLED"))
               .when(F.col("price") < F.col("price_before"), F.lit("CAPPED"))
               .otherwise(F.lit("FLOORED")))
    return changed.select("record_id", "date", "sku_id",
                          F.col("price_before").alias("original_price"),
                          F.col("price").alias("corrected_price"),
                          action.alias("action"))
