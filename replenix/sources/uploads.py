"""Sales files that arrive as text, one whole CSV or JSON file per row.

Branches name, order and pad their columns as they like, so columns bind by name.
Records are cut out of a file with string functions alone. In a CSV text, every second piece
between double quotes lies outside them, and only there do commas and line breaks part fields and records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from replenix.functions import parsing

REQUIRED = ("date", "sku_id", "quantity_sold")
TEXT_FIELDS = ("sku_id", "category")

# Code points that no text may hold: they mark where fields and records end.
FIELD_END, RECORD_END = "\uFFFF", "\uFFFE"


def _typed() -> Mapping[str, Column]:
    """How the other columns are read from trimmed text; text that gives NULL fails."""
    value = F.col("_value")
    return {
        "date": F.when(value.rlike(parsing.FORMAT_SHAPES["yyyy-MM-dd"]), value.try_cast("date")),
        "quantity_sold": F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint")),
        "price": parsing.plain_number(value),
    }


def csv_records(content: Column) -> Column:
    """The records of a CSV text as written, header first, without blank lines. Their fields end in ``FIELD_END``."""
    outside = lambda part: F.regexp_replace(F.translate(part, ",", FIELD_END), "\r?\n", RECORD_END)
    marked = F.array_join(F.transform(F.split(content, '"'), lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part)), '"')
    lines = F.transform(F.split(marked, RECORD_END), lambda line: F.regexp_replace(line, "\r$", ""))
    return F.filter(lines, lambda line: F.trim(line) != "")


def csv_fields(record: Column) -> Column:
    """The values of one record, without the quotes around them."""
    return F.transform(F.split(record, FIELD_END), lambda field: F.when(
        field.rlike(r'(?s)^\s*".*"\s*$'), F.replace(F.regexp_replace(field, r'^\s*"|"\s*$', ""), F.lit('""'), F.lit('"'))).otherwise(field))


def column_name(text: Column) -> Column:
    return F.lower(F.trim(text))


def read_records(uploads: DataFrame, columns: Sequence[str], required: Sequence[str] = REQUIRED) -> DataFrame:
    """One row per record: ``row_no`` from 1, ``record`` as written, and the text of ``columns``, NULL where a record has none.

    A file that can't be used gives one row without ``row_no`` and with the ``reason``:
    it lacks a required column, isn't a whole JSON array, or has another format. The first of two columns with one
    name counts. JSON records are written anew, so their spaces outside texts are lost.
    """
    is_csv, is_json = F.lower("format") == "csv", F.lower("format") == "json"
    files = uploads.select("upload_id", "file_name", "format", F.when(is_csv, csv_records(F.regexp_replace("content", "^\uFEFF", ""))).when(
        is_json, F.from_json("content", "array<string>")).alias("_lines"))
    header = F.transform(csv_fields(F.get("_lines", F.lit(0))), column_name)
    files = files.withColumn("_header", F.when(is_csv, F.coalesce(header, F.array().cast("array<string>"))))

    def has(name: str) -> Column:
        in_json = F.exists("_lines", lambda record: F.array_contains(F.transform(F.json_object_keys(record), column_name), name))
        return F.when(is_csv, F.array_contains("_header", name)).otherwise(F.coalesce(in_json, F.lit(False)))

    missing = F.array_join(F.array_compact(F.array(*[F.when(~has(c), F.lit(c)) for c in required])), ", ")
    files = files.withColumn("_missing", missing)
    reason = (F.when(~F.coalesce(is_csv | is_json, F.lit(False)), F.lit("unknown format"))
              .when(F.col("_lines").isNull(), F.lit("not a whole JSON array"))
              .when(F.col("_missing") != "", F.concat(F.lit("missing columns: "), F.col("_missing"))))
    files = files.withColumn("reason", reason)
    body = F.when(F.col("reason").isNull(), F.when(is_csv, F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1)))).otherwise(F.col("_lines")))
    rows = files.select("upload_id", "file_name", "reason", *[F.array_position("_header", c).cast("int").alias(f"_at_{c}") for c in columns],
                        F.posexplode_outer(body).alias("_at", "_record"))
    rows = (rows.withColumn("_fields", F.when(F.col("_at_" + columns[0]).isNotNull(), csv_fields(F.col("_record"))))
                .withColumn("_object", F.when(F.col("_fields").isNull(), F.map_entries(F.from_json("_record", "map<string,string>")))))

    def text(name: str) -> Column:
        entry = F.get(F.filter("_object", lambda e: column_name(e["key"]) == name), F.lit(0))
        return F.when(F.col("_fields").isNull(), entry["value"]).when(F.col(f"_at_{name}") > 0, F.get("_fields", F.col(f"_at_{name}") - 1))

    return rows.select("upload_id", "file_name", "reason", (F.col("_at") + 1).cast("bigint").alias("row_no"),
                       F.translate("_record", FIELD_END, ",").alias("record"), *[text(c).alias(c) for c in columns])


def type_records(records: DataFrame) -> DataFrame:
    """Typed sales records with ``bad_columns``, the sorted names of columns whose text doesn't fit their type.

    Dates are yyyy-MM-dd, quantities whole numbers and prices plain decimal ones; spaces around
    them don't matter. Empty text is NULL and no failure. The other values of a failed record stay.
    """
    typed = _typed()
    for name, value in typed.items():
        records = (records.withColumn("_value", F.nullif(F.trim(name), F.lit(""))).withColumn(name, value)
                   .withColumn(f"_bad_{name}", F.when(F.col("_value").isNotNull() & F.col(name).isNull(), F.lit(name))))
    for name in TEXT_FIELDS:
        records = records.withColumn(name, F.nullif(F.col(name), F.lit("")))
    bad = F.array_compact(F.array(*[F.col(f"_bad_{name}") for name in sorted(typed)]))
    return records.withColumn("bad_columns", bad).drop("_value", *[f"_bad_{name}" for name in typed])
