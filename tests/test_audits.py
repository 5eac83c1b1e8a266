"""Uploads against the csv and json modules, and hand-worked examples of the checks of records against each other."""

import csv
import datetime as dt
import io
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from replenix.operators import audit
from replenix.plans import audits
from replenix.sources import uploads

D = dt.date
COLUMNS = audits.UPLOAD_COLUMNS


def day(text):
    try:
        return D.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


TYPES = {"date": day, "quantity_sold": lambda t: int(t) if re.fullmatch(r"[+-]?\d+", t) else None,
         "price": lambda t: float(t) if re.fullmatch(r"[+-]?\d+(\.\d+)?", t) else None}


def plain_version(kind, content):
    """Records of one file by Python's own readers; None for a rejected file."""
    if kind == "csv":
        lines = [r for r in csv.reader(io.StringIO(content)) if r]
        rows = [dict(zip([c.strip().lower() for c in lines[0]], r)) for r in lines[1:]]
        names = {c.strip().lower() for c in lines[0]}
    else:
        try:
            rows = [{k.strip().lower(): v if v is None or isinstance(v, str) else json.dumps(v) for k, v in o.items()} for o in json.loads(content)]
        except ValueError:
            return None
        names = {k for r in rows for k in r}
    if not {"date", "sku_id", "quantity_sold"} <= names:
        return None
    out = []
    for n, row in enumerate(rows, 1):
        values, bad = {}, []
        for c in COLUMNS:
            text = row.get(c) or None
            if text is not None and c in TYPES:
                text = text.strip() or None
                value = text and TYPES[c](text)
                if text is not None and value is None:
                    bad.append(c)
                text = value
            values[c] = text
        out.append((n, *values.values(), sorted(bad)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uploads_match_plain_readers(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    found = {}
    for r in audits.scan_uploads(spark, root, out=f"{scratch}/out").orderBy("upload_id", "row_no").collect():
        found.setdefault(r["upload_id"], []).append(tuple(r)[1:])
    files = spark.read.parquet(f"{root}/sales_uploads.parquet").collect()
    wanted = {f["upload_id"]: plain_version(f["format"], f["content"]) for f in files}
    assert found == {i: rows for i, rows in wanted.items() if rows}
    rejected = {r["upload_id"] for r in spark.read.parquet(f"{scratch}/out/rejected_files").collect()}
    assert rejected == {i for i, rows in wanted.items() if rows is None}
    bad = spark.read.parquet(f"{scratch}/out/bad_records")
    assert bad.count() == sum(bool(r[-1]) for rows in found.values() for r in rows)


def scan(spark, *files):
    table = spark.createDataFrame([(i, f"f{i}", kind, text) for i, (kind, text) in enumerate(files)], "upload_id long, file_name string, format string, content string")
    rows = uploads.type_records(uploads.read_records(table, COLUMNS)).orderBy("upload_id", "row_no").collect()
    return [(r["upload_id"], r["row_no"], *[r[c] for c in COLUMNS], r["bad_columns"], r["reason"]) for r in rows], [r["record"] for r in rows]


def test_same_record_from_csv_and_json(spark):
    """The file contents are made up for the test."""
    text = ' Quantity_Sold,note,DATE ,sku_id,price\r\n\r\n 3 ,"two\r\nlines, ""quoted""",2025-01-31," A,""b"" ",-1.50,surplus\r\n2.5,x,2025-02-30,,$1\r\n'
    as_json = json.dumps([{" Quantity_Sold": " 3 ", "DATE ": "2025-01-31", "sku_id": ' A,"b" ', "price": -1.5, "note": None},
                          {"Quantity_sold": 2.5, "date": "2025-02-30", "sku_id": "", "PRICE": "$1"}])
    rows, records = scan(spark, ("csv", text), ("json", as_json))
    expected = [(1, D(2025, 1, 31), ' A,"b" ', 3, -1.5, None, [], None), (2, None, None, None, None, None, ["date", "price", "quantity_sold"], None)]
    assert rows == [(i, *r) for i in (0, 1) for r in expected]
    assert records[1] == "2.5,x,2025-02-30,,$1" and json.loads(records[3])["PRICE"] == "$1"


def test_rejected_and_empty_files(spark):
    """The file contents are made up for the test."""
    rows, _ = scan(spark, ("csv", "date,price\n2025-01-01,1"), ("json", '[{"date": "2025-01-01"}, {"da'), ("xml", "<a/>"), ("csv", ""), ("csv", "date,sku_id,quantity_sold"),
                   ("json", "[]"), (None, None))
    assert [(r[0], r[1], r[-1]) for r in rows] == [
        (0, None, "missing columns: sku_id, quantity_sold"), (1, None, "not a whole JSON array"), (2, None, "unknown format"),
        (3, None, "missing columns: date, sku_id, quantity_sold"), (4, None, None), (5, None, "missing columns: date, sku_id, quantity_sold"),
        (6, None, "unknown format")]


LINES = "record_id long, upload_file string, received_at timestamp, date string, price string"


def test_each_line_is_kept_once(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    lines = spark.createDataFrame([(1, "b", early, "x", "1"), (1, "a", late, "x", "1"), (2, "b", early, None, "1"), (2, "b", early, "y", None), (2, "b", early, "y", None),
                                   (3, "a", early, "x", "1")], LINES)
    kept = audit.deduplicate_lines(lines)
    found = {r["record_id"]: tuple(r)[1:] for r in kept.collect()}
    assert found == {1: ("b", early, "x", "1", 2, False), 2: ("b", early, "y", None, 3, True), 3: ("a", early, "x", "1", 1, False)}
    dropped = {(r["record_id"], r["date"], r["n_dropped"]) for r in audit.dropped_copies(lines, kept).collect()}
    assert dropped == {(1, "x", 1), (2, None, 1), (2, "y", 1)}
    again = audit.deduplicate_lines(kept.select(lines.columns)).collect()
    assert {tuple(r)[:5] for r in again} == {tuple(r)[:5] for r in kept.collect()} and all(r["n_copies"] == 1 and not r["conflicting"] for r in again)


def test_only_the_first_copy_s_values_are_moved(spark, capsys):
    audit.deduplicate_lines(spark.createDataFrame([], LINES)).explain("formatted")
    assert len(re.findall(r"partial_(?:min|max)\((?:named_)?struct", capsys.readouterr().out)) == 1


def test_dropped_and_kept_copies_add_up(spark, data_dir, scratch):
    kept = audits.deduplicate_sales(spark, os.path.join(data_dir, "odd"), out=f"{scratch}/out")
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "sales_raw.parquet")).count()
    dropped = spark.read.parquet(f"{scratch}/out/dropped_copies").agg(F.sum("n_dropped")).first()[0]
    assert kept.agg(F.sum("n_copies")).first()[0] == lines == kept.count() + dropped


def test_only_repeated_lines_are_compared(spark, data_dir, scratch, monkeypatch):
    compared, find = [], audit.deduplicate_lines
    monkeypatch.setattr(audit, "deduplicate_lines", lambda lines: compared.append(lines.count()) or find(lines))
    kept = audits.deduplicate_sales(spark, os.path.join(data_dir, "odd"), out=f"{scratch}/out")
    assert compared == [kept.where("n_copies > 1").agg(F.sum("n_copies")).first()[0]]


def test_counts_come_before_the_days_trade(spark):
    at = lambda d, h=6: dt.datetime(2025, 12, d, h)
    loads = spark.createDataFrame([("A", "a", 10.0, at(1)), ("A", "a", 12.0, at(1, 9)), ("A", "a", None, at(1, 10)), ("A", "a", 20.0, at(5)), ("B", "b", 1.0, at(1))],
                                  "sku_id string, sku_name string, current_stock double, loaded_at timestamp")
    deliveries = spark.createDataFrame([(1, "A", D(2025, 12, 1), 5.0), (1, "A", D(2025, 12, 1), 5.0), (2, "A", D(2025, 12, 5), 9.0), (3, "A", D(2025, 12, 2), None), (4, "A", None, 7.0)],
                                       "delivery_id long, sku_id string, received_date date, received_qty double")
    daily = spark.createDataFrame([("A", D(2025, 11, 30), 50.0), ("A", D(2025, 12, 1), 2.0), ("A", D(2025, 12, 4), -1.0), ("A", D(2025, 12, 5), 30.0)], "sku_id string, date date, quantity_sold double")
    assert [tuple(r) for r in audit.stock_reconciliation(loads, deliveries, daily).collect()] == [
        ("A", D(2025, 12, 1), D(2025, 12, 5), 12.0, 5.0, 1.0, 16.0, 20.0, 4.0)]


def test_comparison_days_skip_other_events_and_count_empty_days(spark):
    first = D(2025, 3, 1)
    sold = [(0, 10.0), (7, 4.0), (14, 100.0), (21, 30.0), (28, 8.0)]  # day 21 is the event; day 14 has one of its own
    daily = spark.createDataFrame([("A", first + dt.timedelta(days=n), q) for n, q in sold] + [("NEW", first, 1.0)], "sku_id string, date date, quantity_sold double")
    events = spark.createDataFrame([(first + dt.timedelta(days=21), "Fair", 2.0)] * 2 + [(first + dt.timedelta(days=14), "Rain", 0.5), (D(2030, 1, 1), "Later", 1.0)], "date date, name string, impact double")
    products = spark.createDataFrame([("A", "Staple")], "sku_id string, category string")
    found = {(r["name"], r["category"]): tuple(r)[3:] for r in audit.event_impact(daily, events, products).collect()}
    assert found["Fair", "Staple"] == (30.0, 3, (10.0 + 4.0 + 8.0) / 3, 30.0 / (22.0 / 3), 2.0, 30.0 / (22.0 / 3) - 2.0)
    assert found["Fair", "Unknown"] == (0.0, 3, 1.0 / 3, 0.0, 2.0, -2.0)
    assert set(found) == {(n, c) for n in ("Fair", "Rain") for c in ("Staple", "Unknown")}


def test_a_price_at_the_tolerance_does_not_stray(spark):
    sales = spark.createDataFrame([("A", D(2025, 1, 1), 2.0, p) for p in (1.15, 0.85, 1.16, 0.0)] + [("A", D(2025, 1, 2), 1.0, 1.15)], "sku_id string, date date, quantity_sold double, price double")
    products = spark.createDataFrame([("A", 1.0)], "sku_id string, base_price double")
    row, = audit.price_variance(sales, products).collect()
    assert tuple(row)[:7] == ("A", D(2025, 1, 1), 1.0, 3, 1, 1.16, 1.16) and row["revenue_effect"] == pytest.approx(0.32)


def test_stock_at_risk_by_expiry_date(spark):
    stock = spark.createDataFrame([("A", D(2025, 12, 31), 10.0), ("B", D(2026, 1, 3), 10.0), ("C", D(2026, 1, 30), 10.0), ("D", None, 10.0), ("E", D(2026, 1, 2), 0.0), ("F", D(2026, 1, 9), 4.0)],
                                  "sku_id string, expiry_date date, current_stock double")
    forecast = spark.createDataFrame([(s, 2.0) for s in "ABCDE"], "sku_id string, yhat double")
    found = {r["sku_id"]: (r["days_left"], r["at_risk_units"], r["at_risk_value"]) for r in audit.expiring_stock(stock, forecast, D(2025, 12, 31)).collect()}
    assert found == {"A": (0, 10.0, 50.0), "B": (3, 4.0, 20.0), "C": (30, 0.0, 0.0), "F": (9, 4.0, 20.0)}
