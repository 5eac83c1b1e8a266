"""Calendar rules as column expressions.

Day of week follows Monday = 0 (Spark's ``weekday``), so Friday is 4.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FRIDAY = 4
SATURDAY = 5
# Border-trading days of the month (cross-border shoppers around these days).
BORDER_DAYS = (1, 15, 25)
# School terms by month: months 1-4, 5-8 and 9-12.
TERM_BY_MONTH = (("Term1", 1, 4), ("Term2", 5, 8), ("Term3", 9, 12))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_payday(date, rule: str = "late_friday") -> Column:
    """Payday flag.

    ``late_friday``: day of month > 25 and a Friday.
    ``late_month``: day of month > 25, or the last day of the month.
    """
    d = _col(date)
    if rule == "late_friday":
        return (F.dayofmonth(d) > 25) & (F.weekday(d) == FRIDAY)
    if rule == "late_month":
        return (F.dayofmonth(d) > 25) | (d == F.last_day(d))
    raise ValueError(f"unknown payday rule {rule!r}")


def is_border_day(date) -> Column:
    return F.dayofmonth(_col(date)).isin(*BORDER_DAYS)


def school_term_by_month(date) -> Column:
    m = F.month(_col(date))
    expr = None
    for term, lo, hi in TERM_BY_MONTH:
        cond = m.between(lo, hi)
        expr = F.when(cond, F.lit(term)) if expr is None else expr.when(cond, F.lit(term))
    return expr


def is_weekend(date) -> Column:
    return F.weekday(_col(date)) >= SATURDAY


def epoch_instant(date) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * F.lit(86400))
