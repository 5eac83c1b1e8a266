"""Column expressions that turn raw upload text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none raises on bad input (ANSI-safe ``try_`` forms).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits, optional fraction, nothing else.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Accepted sale-date formats, tried in order (ISO first, then day first).
SALES_DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy")
# Accepted inventory-date formats (ISO first, then month first).
INVENTORY_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
# Text shape of each format: a format is only tried on text of its shape, so
# lines in another format never pay for a failed parse.
FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}

TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(text) -> Column:
    """Double value of text that is a plain decimal number, else NULL.

    The regex guard matters: a bare cast would accept ``5D``, ``NaN`` or
    ``Infinity``.
    """
    t = _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_price(text, fill: float | None = 0.0) -> Column:
    """Price text to a number.

    Trim, upper-case and drop commas; a text longer than one character that
    holds ``M`` is in millions (every ``M`` removed, value times 1e6). What
    remains must be a plain number; anything else, NULL included, becomes
    ``fill`` (``fill=None`` keeps NULL).
    """
    t = F.translate(F.upper(F.trim(_col(text))), ",", "")
    millions = (F.length(t) > 1) & t.contains("M")
    body = F.when(millions, F.translate(t, "M", "")).otherwise(t)
    value = plain_number(body) * F.when(millions, F.lit(1e6)).otherwise(F.lit(1.0))
    return value if fill is None else F.coalesce(value, F.lit(float(fill)))


def parse_quantity(text) -> Column:
    """Quantity text (trimmed) as a double, NULL when not a plain number."""
    return plain_number(F.trim(_col(text)))


def parse_flag(text) -> Column:
    """true/1/yes and false/0/no in any case and padding; otherwise NULL."""
    t = F.lower(F.trim(_col(text)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_date(text, formats=SALES_DATE_FORMATS) -> Column:
    """First format that parses the text as a real calendar date, else NULL."""
    t = _col(text)
    return F.coalesce(*[F.when(t.rlike(FORMAT_SHAPES[f]), F.try_to_date(t, f)) if f in FORMAT_SHAPES
                        else F.try_to_date(t, f) for f in formats])


def parse_int_text(text, default: int = 1) -> Column:
    """Trimmed text that is a plain number, truncated to int; else ``default``."""
    v = plain_number(F.trim(_col(text)))
    return F.coalesce(trunc_int(v), F.lit(default))


def trunc_long(x) -> Column:
    """Round toward zero to a bigint (NULL when out of range)."""
    return _col(x).try_cast("long")


def trunc_int(x) -> Column:
    """Round toward zero to an int (NULL when out of range)."""
    return _col(x).try_cast("long").try_cast("int")
