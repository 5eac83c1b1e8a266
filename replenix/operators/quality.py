"""Data-quality, anomaly and compliance checks.

Checks return rows with their evidence (counts, observed value, threshold)
rather than sentences. Every SKU list, pattern and threshold is an argument.
Each check is one aggregate over its input; the fact table is scanned once
per check and reduced map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from replenix.functions import rules

# Required columns of each data contract, and the type family each must have.
CONTRACTS = {
    "sales": ("date", "sku_id", "quantity_sold", "price", "category"),
    "cleaned_sales": ("date", "sku_id", "quantity_sold", "price", "is_border_day"),
    "features": ("date", "sku_id", "quantity_sold", "price", "lag_7"),
}
TYPE_FAMILIES = {
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "sku_id": (T.StringType,),
    "category": (T.StringType,),
    "quantity_sold": (T.NumericType,),
    "price": (T.NumericType,),
    "lag_7": (T.NumericType,),
    "is_border_day": (T.BooleanType,),
}
ROW_RULES = (
    ("null_date", lambda: F.col("date").isNull()),
    ("null_sku_id", lambda: F.col("sku_id").isNull()),
    ("null_quantity_sold", lambda: F.col("quantity_sold").isNull()),
    ("null_price", lambda: F.col("price").isNull()),
    ("null_category", lambda: F.col("category").isNull()),
    ("negative_quantity", lambda: F.col("quantity_sold") < 0),
    ("negative_price", lambda: F.col("price") < 0),
)


class ContractError(ValueError):
    """A table does not have the columns or types its contract requires."""


def schema_problems(df: DataFrame, kind: str) -> list[str]:
    """Missing columns and wrong type families, found from the schema alone."""
    if kind not in CONTRACTS:
        raise ContractError(f"unknown data kind {kind!r}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for c in CONTRACTS[kind]:
        if c not in fields:
            problems.append(f"missing column {c}")
        elif not isinstance(fields[c], TYPE_FAMILIES[c]):
            problems.append(f"column {c} has type {fields[c].simpleString()}")
    return problems


def check_contract(df: DataFrame, kind: str = "sales") -> DataFrame:
    """Each row with ``valid`` and the sorted list of rules it breaks.

    Schema problems are reported before any data is read (raising
    :class:`ContractError`). Split the result with :func:`split_valid`.
    """
    problems = schema_problems(df, kind)
    if problems:
        raise ContractError("; ".join(problems))
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond(), F.lit(name)) for name, cond in ROW_RULES
                                                      if name != "null_category" or "category" in df.columns])))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))


def check_forecast_input(daily: DataFrame) -> DataFrame:
    """Per SKU: bad values and which models its daily series can feed."""
    agg = daily.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.datediff(F.max("date"), F.min("date")).alias("span_days"),
        F.count_if(F.col("quantity_sold") < 0).alias("n_negative"),
        F.bool_and(F.col("quantity_sold") == 0).alias("all_zero"),
    )
    n, span, zero = F.col("n_rows"), F.col("span_days"), F.col("all_zero")
    return agg.select(
        "sku_id", "n_rows", F.col("span_days").cast("int").alias("span_days"), "n_negative", "all_zero",
        ((n >= 10) & (span >= 5)).alias("sarima_ok"),
        ((n >= 10) & ~zero).alias("trend_seasonal_ok"),
        ((n >= 5) & ~zero).alias("tsb_ok"),
        (n >= 10).alias("ensemble_ok"),
        F.when(F.col("n_negative") == 0, F.lit("ok")).otherwise(F.lit("negative_values")).alias("status"),
    )


def check_price_ceiling(sales: DataFrame, limit: float = 100.0) -> DataFrame:
    """Prices above a ceiling: a sign of local currency entered as dollars."""
    over = F.col("price") > F.lit(float(limit))
    return (sales.agg(F.count_if(over).alias("n_rows"), F.max("price").alias("max_price"))
                 .select("n_rows", "max_price", F.lit(float(limit)).alias("threshold"),
                         (F.col("n_rows") > 0).alias("fires")))


def _uplift(sales: DataFrame, cond, name: str, factor: float) -> DataFrame:
    agg = sales.agg(F.avg(F.when(cond, F.col("quantity_sold"))).alias(name),
                    F.avg("quantity_sold").alias("overall_mean"))
    thr = F.lit(float(factor)) * F.col("overall_mean")
    return agg.select(name, "overall_mean", thr.alias("threshold"),
                      F.coalesce(F.col(name) < thr, F.lit(False)).alias("fires"))


def check_month_end_uplift(sales: DataFrame, factor: float = 1.2) -> DataFrame:
    """Month-end lines should sell ``factor`` times the mean line; silent without month ends."""
    return _uplift(sales, F.col("date") == F.last_day("date"), "month_end_mean", factor)


def check_holiday_uplift(sales: DataFrame, factor: float = 1.5, flag: str = "is_public_holiday") -> DataFrame:
    """Holiday lines should sell ``factor`` times the mean line; silent without holidays."""
    return _uplift(sales, F.col(flag), "holiday_mean", factor)


def check_zero_sales(dense: DataFrame, skus: Sequence[str] = rules.CRITICAL_SKUS, limit: int = 3) -> DataFrame:
    """Critical SKUs with more than ``limit`` zero-sales days (gap-filled series)."""
    return (dense.where(F.col("sku_id").isin(*skus))
                 .groupBy("sku_id").agg(F.count_if(F.col("quantity_sold") == 0).alias("n_zero_days"))
                 .select("sku_id", "n_zero_days", F.lit(int(limit)).alias("threshold"),
                         (F.col("n_zero_days") > limit).alias("fires")))


def check_expired_stock(inventory: DataFrame, products: DataFrame, as_of: dt.date,
                        categories: Sequence[str] = rules.PERISHABLE_CATEGORIES) -> DataFrame:
    """Perishable SKUs whose expiry date is on or before ``as_of`` (NULL never expires)."""
    cats = (products.where(F.col("category").isin(*categories))
                    .select("sku_id").distinct())
    per = inventory.join(cats, "sku_id", "left_semi")
    return (per.agg(F.count(F.lit(1)).alias("n_perishable"),
                    F.count_if(F.col("expiry_date") <= F.lit(as_of)).alias("n_expired"))
               .withColumn("fires", F.col("n_expired") > 0))


def check_essential_stock(inventory: DataFrame, pattern: str = rules.ESSENTIAL_PATTERN,
                          floor: float = rules.ESSENTIAL_FLOOR) -> DataFrame:
    """Essential SKUs (id matches ``pattern``) with stock below ``floor``."""
    ess = F.col("sku_id").rlike(pattern)
    return (inventory.agg(F.count_if(ess).alias("n_essential"),
                          F.count_if(ess & (F.col("current_stock") < F.lit(float(floor)))).alias("n_low"))
                     .withColumn("fires", F.col("n_low") > 0))


def detect_demand_spikes(sales: DataFrame, pattern: str = "MEALIE", factor: float = 3.0) -> DataFrame:
    """Dates with a matching line above ``factor`` times the pooled exact median.

    The median is Spark's exact ``median`` (a value-count map, combined
    map-side), used as a scalar subquery: computed once, then a plain value
    in the filter, with no join.
    """
    m = sales.where(F.col("sku_id").contains(pattern))
    med = m.agg(F.median("quantity_sold")).scalar()
    j = (m.withColumn("pooled_median", med)
          .where(F.col("quantity_sold") > F.lit(float(factor)) * F.col("pooled_median")))
    return j.groupBy("date").agg(F.first("pooled_median").alias("pooled_median"),
                                 F.max("quantity_sold").alias("max_quantity"))


def check_seasonal_demand(sales: DataFrame, sku: str = "PREPAID_POWER_20", months: Sequence[int] = (5, 6, 7),
                          factor: float = 2.0) -> DataFrame:
    """The SKU's peak-month **sum** against ``factor`` times the all-SKU mean line in those months."""
    in_months = F.month("date").isin(*months)
    is_sku = F.col("sku_id") == sku
    agg = sales.agg(F.bool_or(is_sku).alias("_present"),
                    F.sum(F.when(is_sku & in_months, F.col("quantity_sold"))).alias("_sum"),
                    F.avg(F.when(in_months, F.col("quantity_sold"))).alias("all_mean"))
    thr = F.lit(float(factor)) * F.col("all_mean")
    return (agg.where(F.col("_present"))
               .select(F.coalesce("_sum", F.lit(0.0)).alias("sku_sum"), "all_mean", thr.alias("threshold"),
                       F.coalesce(F.coalesce("_sum", F.lit(0.0)) < thr, F.lit(False)).alias("fires")))


def price_violations(sales: DataFrame, bands: DataFrame) -> DataFrame:
    """Per banded SKU and side: count, first date, most extreme price, violated bound."""
    j = sales.where(F.col("price").isNotNull()).join(bands.select("sku_id", "min_price", "max_price"), "sku_id")
    side = F.when(F.col("price") < F.col("min_price"), F.lit("below_min")).when(F.col("price") > F.col("max_price"), F.lit("above_max"))
    v = j.withColumn("side", side).where(F.col("side").isNotNull())
    return (v.groupBy("sku_id", "side")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
                  F.min("price").alias("_lo"), F.max("price").alias("_hi"),
                  F.first("min_price").alias("_min"), F.first("max_price").alias("_max"))
             .select("sku_id", "side", "n_rows", "first_date",
                     F.when(F.col("side") == "below_min", F.col("_lo")).otherwise(F.col("_hi")).alias("extreme_price"),
                     F.when(F.col("side") == "below_min", F.col("_min")).otherwise(F.col("_max")).alias("bound")))


def violating_rows(sales: DataFrame, bands: DataFrame) -> DataFrame:
    j = sales.where(F.col("price").isNotNull()).join(bands.select("sku_id", "min_price", "max_price"), "sku_id")
    return j.where((F.col("price") < F.col("min_price")) | (F.col("price") > F.col("max_price")))


def compliance_summary(violations: DataFrame) -> DataFrame:
    """Per SKU: violation count, highest price and first date. No rows is a clean report."""
    return violations.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n_violations"),
                                            F.max("price").alias("max_price"),
                                            F.min("date").alias("first_date"))


FINDING_SCHEMA = "section string, rule string, subject string, n_rows bigint, observed double, threshold double"


def finding(df: DataFrame, section: str, rule: str, subject=None, n_rows=None, observed=None, threshold=None) -> DataFrame:
    def lit_or(c, typ):
        if c is None:
            return F.lit(None).cast(typ)
        return (F.col(c) if isinstance(c, str) else c).cast(typ)
    return df.select(F.lit(section).alias("section"), F.lit(rule).alias("rule"),
                     lit_or(subject, "string").alias("subject"),
                     (lit_or(n_rows, "long") if n_rows is not None else F.lit(1).cast("long")).alias("n_rows"),
                     lit_or(observed, "double").alias("observed"), lit_or(threshold, "double").alias("threshold"))


def line_findings(sales: DataFrame, price_limit: float = 100.0, month_end_factor: float = 1.2, holiday_factor: float = 1.5,
                  seasonal_sku: str = "PREPAID_POWER_20", peak_months: Sequence[int] = (5, 6, 7), peak_factor: float = 2.0) -> DataFrame:
    """Fired findings of the contract, price ceiling, month-end, holiday and seasonal checks, from one aggregate over the lines."""
    q, month = F.col("quantity_sold"), F.month("date").isin(*peak_months)
    own = F.col("sku_id") == seasonal_sku
    facts = sales.agg(
        *[F.count_if(broken()).alias(name) for name, broken in ROW_RULES],
        F.count_if(F.col("price") > price_limit).alias("over"), F.max("price").alias("highest"), F.avg(q).alias("mean"),
        F.avg(F.when(F.col("date") == F.last_day("date"), q)).alias("month_end"), F.avg(F.when(F.col("is_public_holiday"), q)).alias("holiday"),
        F.coalesce(F.sum(F.when(own & month, q)), F.lit(0.0)).alias("own"), F.bool_or(own).alias("sold"), F.avg(F.when(month, q)).alias("peak"))

    def case(section: str, rule: str, fires, n_rows=None, observed=None, threshold=None, subject: str | None = None):
        number = lambda c: F.lit(None).cast("double") if c is None else c.cast("double")
        found = F.struct(F.lit(section).alias("section"), F.lit(rule).alias("rule"), F.lit(subject).cast("string").alias("subject"),
                         (F.lit(1) if n_rows is None else n_rows).cast("long").alias("n_rows"), number(observed).alias("observed"),
                         number(threshold).alias("threshold"))
        return F.when(fires, found)

    below = lambda section, rule, value, bound, subject=None: case(section, rule, value < bound, None, value, bound, subject)
    cases = [case("schema_errors", name, F.col(name) > 0, F.col(name)) for name, _ in ROW_RULES] + [
        case("quality_issues", "price_ceiling", F.col("over") > 0, F.col("over"), F.col("highest"), F.lit(float(price_limit))),
        below("quality_issues", "month_end_uplift", F.col("month_end"), month_end_factor * F.col("mean")),
        below("anomalies", "holiday_uplift", F.col("holiday"), holiday_factor * F.col("mean")),
        below("anomalies", "seasonal_demand", F.when(F.col("sold"), F.col("own")), peak_factor * F.col("peak"), seasonal_sku),
    ]
    return facts.select(F.explode(F.array_compact(F.array(*cases))).alias("f")).select("f.*")


class ValidationFailed(RuntimeError):
    """Strict validation found at least one finding."""


def digest(findings: DataFrame, keep: int = 5) -> DataFrame:
    """Keep ``keep`` findings per section and add one row counting the rest."""
    from pyspark.sql import Window
    w = Window.partitionBy("section").orderBy("rule", "subject")
    ranked = findings.withColumn("_rn", F.row_number().over(w))
    kept = ranked.where(F.col("_rn") <= keep).drop("_rn")
    rest = (ranked.where(F.col("_rn") > keep).groupBy("section")
                  .agg(F.count(F.lit(1)).alias("n_rows"))
                  .select("section", F.lit("more_findings").alias("rule"), F.lit(None).cast("string").alias("subject"),
                          "n_rows", F.lit(None).cast("double").alias("observed"), F.lit(None).cast("double").alias("threshold")))
    return kept.unionByName(rest)
