"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

Each constant is a second, independent statement of a job's result over the
same tables registered as views under their names; the tests compare the
Spark jobs with them. Models fitted numerically and streams have none.
"""

from __future__ import annotations

NUM = "'[+-]?[0-9]+([.][0-9]+)?'"

# Cleaned sales lines: parsed date, canonical SKU, numeric quantity and price, flags.
CLEAN_SALES_CTE = f"""
price_text AS (
  SELECT r.*, replace(upper(trim(r.price)), ',', '') AS _pt FROM sales_raw r
),
parsed AS (
  SELECT p.record_id,
    CASE WHEN regexp_full_match(p.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(p.date AS DATE)
         WHEN regexp_full_match(p.date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME(p.date, '%d/%m/%Y') AS DATE)
    END AS date,
    upper(COALESCE(a.sku_id, lower(p.sku_id))) AS sku_id,
    p.sku_name,
    CASE WHEN regexp_full_match(trim(p.quantity_sold), {NUM}) THEN CAST(trim(p.quantity_sold) AS DOUBLE) END AS quantity_sold,
    COALESCE(CASE WHEN length(_pt) > 1 AND contains(_pt, 'M') THEN
                    CASE WHEN regexp_full_match(replace(_pt, 'M', ''), {NUM}) THEN CAST(replace(_pt, 'M', '') AS DOUBLE) * 1000000.0 END
                  ELSE CASE WHEN regexp_full_match(_pt, {NUM}) THEN CAST(_pt AS DOUBLE) END END, 0.0) AS price,
    p.category,
    CASE WHEN lower(trim(p.promotion_flag)) IN ('true', '1', 'yes') THEN TRUE
         WHEN lower(trim(p.promotion_flag)) IN ('false', '0', 'no') THEN FALSE END AS promotion_flag,
    p.received_at
  FROM price_text p LEFT JOIN sku_aliases a ON lower(p.sku_id) = a.alias
),
cs AS (
  SELECT record_id, date, sku_id, sku_name, quantity_sold, price, category, promotion_flag,
         day(date) > 25 AND isodow(date) = 5 AS is_payday,
         day(date) IN (1, 15, 25) AS is_border_day,
         date IN (SELECT date FROM holidays) AS is_public_holiday,
         received_at
  FROM parsed WHERE date IS NOT NULL AND quantity_sold IS NOT NULL
)"""

DAILY_CTE = """
daily AS (
  SELECT sku_id, date, sum(quantity_sold) AS quantity_sold, count(*) AS n_lines
  FROM cs WHERE sku_id IS NOT NULL GROUP BY sku_id, date
)"""

DENSE_CTE = """
spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id),
dense AS (
  SELECT s.sku_id, CAST(g.d AS DATE) AS date, COALESCE(dd.quantity_sold, 0.0) AS quantity_sold,
         dd.sku_id IS NULL AS filled
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS d) g
  LEFT JOIN daily dd ON dd.sku_id = s.sku_id AND dd.date = CAST(g.d AS DATE)
)"""

# Current inventory: the latest load per SKU, dates parsed ISO or month first.
INVENTORY_CTE = """
inv_parsed AS (
  SELECT i.*,
    CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expiry_date AS DATE)
         WHEN regexp_full_match(expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(expiry_date, '%m/%d/%Y') AS DATE)
    END AS expiry_d,
    CASE WHEN regexp_full_match(last_restock_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_restock_date AS DATE)
         WHEN regexp_full_match(last_restock_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(last_restock_date, '%m/%d/%Y') AS DATE)
    END AS restock_d
  FROM inventory i
),
cur_inv AS (
  SELECT sku_id, sku_name, current_stock, min_stock_level, supplier_lead_time,
         expiry_d AS expiry_date, restock_d AS last_restock_date, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sku_id
                  ORDER BY loaded_at DESC, current_stock DESC NULLS LAST, sku_name DESC) AS rn FROM inv_parsed)
  WHERE rn = 1
)"""

PRIMARY_CTE = f"""
sup AS (
  SELECT supplier_id,
    min(COALESCE(CASE WHEN regexp_full_match(trim(lead_time_days), {NUM}) THEN TRY_CAST(trunc(CAST(trim(lead_time_days) AS DOUBLE)) AS INTEGER) END, 1)) AS lead,
    min(COALESCE(CASE WHEN regexp_full_match(trim(min_order_qty), {NUM}) THEN TRY_CAST(trunc(CAST(trim(min_order_qty) AS DOUBLE)) AS INTEGER) END, 1)) AS moq,
    min(name) AS name
  FROM suppliers GROUP BY supplier_id
),
prim_map AS (
  SELECT sku_id, supplier_id, supplier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY supplier_id, supplier_name) AS rn
    FROM sku_suppliers WHERE is_primary_supplier) WHERE rn = 1
),
prim AS (
  SELECT m.sku_id, m.supplier_id, CASE WHEN s.supplier_id IS NOT NULL THEN s.name ELSE m.supplier_name END AS supplier_name,
         s.supplier_id IS NOT NULL AS supplier_found,
         CAST(CASE WHEN s.supplier_id IS NOT NULL THEN s.lead ELSE 1 END AS INTEGER) AS lead_time_days,
         CAST(CASE WHEN s.supplier_id IS NOT NULL THEN s.moq ELSE 1 END AS INTEGER) AS min_order_qty
  FROM prim_map m LEFT JOIN sup s ON m.supplier_id = s.supplier_id
)"""

RECS_CTE = """
avgq AS (SELECT sku_id, avg(quantity_sold) AS a FROM cs WHERE sku_id IS NOT NULL GROUP BY sku_id),
rec0 AS (
  SELECT i.sku_id, i.sku_name, COALESCE(i.current_stock, 0.0) AS stock, COALESCE(q.a, 5.0) AS a,
         p.sku_id IS NOT NULL AS found,
         CAST(CASE WHEN p.sku_id IS NOT NULL THEN p.lead_time_days ELSE COALESCE(i.supplier_lead_time, 7) END AS INTEGER) AS lead_time_days,
         CAST(CASE WHEN p.sku_id IS NOT NULL THEN p.min_order_qty ELSE 50 END AS INTEGER) AS min_order_qty,
         CASE WHEN p.sku_id IS NOT NULL THEN p.supplier_name ELSE 'Unknown Supplier' END AS supplier_name,
         COALESCE(i.min_stock_level, 10) AS min_level
  FROM cur_inv i LEFT JOIN avgq q ON i.sku_id = q.sku_id
  LEFT JOIN (SELECT * FROM prim WHERE supplier_found) p ON i.sku_id = p.sku_id
),
rec1 AS (SELECT *, greatest(3 * a, CAST(min_level AS DOUBLE)) AS safety FROM rec0),
rec2 AS (SELECT *, a * lead_time_days + safety AS point FROM rec1),
recs AS (
  SELECT sku_id, sku_name, stock AS current_stock,
         CAST(round(CAST(a AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_demand,
         CAST(trunc(safety) AS BIGINT) AS safety_stock, CAST(trunc(point) AS BIGINT) AS reorder_point,
         stock <= point AS reorder_needed,
         CAST(CASE WHEN stock <= point THEN greatest(CAST(min_order_qty AS BIGINT), CAST(trunc(a * (lead_time_days + 14) - stock) AS BIGINT)) ELSE 0 END AS BIGINT) AS reorder_quantity,
         CAST(CASE WHEN a <= 0 THEN 999 ELSE trunc(stock / a) END AS BIGINT) AS days_of_supply,
         supplier_name, lead_time_days, min_order_qty
  FROM rec2
)"""

ALERTS_CTE = """
alerts AS (
  SELECT sku_id, sku_name,
    CASE WHEN current_stock <= 0 THEN 'Critical' WHEN current_stock <= safety_stock / 2.0 THEN 'Critical'
         WHEN current_stock <= safety_stock THEN 'Low Stock' ELSE 'Reorder Point' END AS alert_type,
    CASE WHEN current_stock <= safety_stock / 2.0 OR current_stock <= 0 THEN 'high'
         WHEN current_stock <= safety_stock THEN 'medium' ELSE 'low' END AS severity,
    current_stock, safety_stock, days_of_supply,
    CASE WHEN current_stock <= 0 THEN 'Out of stock - immediate reorder required'
         WHEN current_stock <= safety_stock / 2.0 THEN 'Critically low stock - reorder urgently'
         WHEN current_stock <= safety_stock THEN 'Stock below safety level' ELSE 'Reorder point reached' END AS message
  FROM recs WHERE current_stock <= safety_stock OR reorder_needed
)"""

# TSB state per SKU from the sparse daily sums (positions are days from the first date).
TSB_CTE = """
tsb_base AS (
  SELECT d.sku_id, d.date, d.quantity_sold, datediff('day', s.f, d.date) + 1 AS t,
         datediff('day', s.f, s.l) + 1 AS n, s.l
  FROM daily d JOIN spans s USING (sku_id)
),
tsb_pos AS (
  SELECT *, count(*) OVER (PARTITION BY sku_id) AS m,
         row_number() OVER (PARTITION BY sku_id ORDER BY t) AS j
  FROM tsb_base WHERE quantity_sold > 0
),
tsb_state AS (
  SELECT sku_id, any_value(n) AS n, any_value(l) AS last_date,
         sum(CASE WHEN t = 1 THEN pow(0.9, n - 1) ELSE 0.1 * pow(0.9, n - t) END) AS prob,
         sum(CASE WHEN j = 1 THEN pow(0.9, m - 1) ELSE 0.1 * pow(0.9, m - j) END * quantity_sold) AS size
  FROM tsb_pos GROUP BY sku_id
),
tsb AS (
  SELECT sku_id, 'tsb' AS model, CAST(last_date + CAST(g.i AS INTEGER) AS DATE) AS date, prob * size AS yhat,
         0.8 * prob * size AS yhat_lower, 1.2 * prob * size AS yhat_upper
  FROM tsb_state, LATERAL (SELECT unnest(range(1, 31)) AS i) g WHERE n >= 5
)"""

SERIES_CTE = """
ser AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date, record_id, quantity_sold, price NULLS FIRST, sku_name NULLS FIRST) AS rn
  FROM cs WHERE sku_id IS NOT NULL
)"""

RECENT_CTE = """
recent AS (
  SELECT sku_id,
         (list(sku_name ORDER BY rn))[1] AS sku_name,
         CAST(count(*) FILTER (WHERE rn > cnt - 30) AS INTEGER) AS n_rows,
         avg(quantity_sold) FILTER (WHERE rn > cnt - 30) AS mean_demand,
         stddev_samp(quantity_sold) FILTER (WHERE rn > cnt - 30) AS std_demand
  FROM (SELECT *, count(*) OVER (PARTITION BY sku_id) AS cnt FROM ser) GROUP BY sku_id
)"""

MA_CTE = """
ma AS (
  SELECT sku_id, 'moving_average' AS model, CAST(DATE '2025-12-31' + CAST(i + 1 AS INTEGER) AS DATE) AS date, yhat,
         greatest(1.0, yhat - 1.96 * s) AS yhat_lower, greatest(yhat + 1.96 * s, 1.2 * yhat) AS yhat_upper
  FROM (SELECT sku_id, g.i, COALESCE(std_demand, 0.0) AS s,
               greatest(1.0, CAST(trunc(COALESCE(mean_demand, 0.0) * (1 + 0.1 * sin(2 * pi() * g.i / 7.0))) AS DOUBLE)) AS yhat
        FROM recent, LATERAL (SELECT unnest(range(0, 30)) AS i) g)
)"""


def _q(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


ORACLES: dict[str, str] = {
    "clean_sales": _q(CLEAN_SALES_CTE, body="""SELECT record_id, date, sku_id, sku_name, quantity_sold, price, category,
        promotion_flag, is_payday, is_border_day, is_public_holiday FROM cs"""),
    "normalize_prices": _q(CLEAN_SALES_CTE, body="""SELECT r.record_id, r.price AS price_text,
        COALESCE(CASE WHEN length(_pt) > 1 AND contains(_pt, 'M') THEN
                   CASE WHEN regexp_full_match(replace(_pt, 'M', ''), """ + NUM + """) THEN CAST(replace(_pt, 'M', '') AS DOUBLE) * 1000000.0 END
                 ELSE CASE WHEN regexp_full_match(_pt, """ + NUM + """) THEN CAST(_pt AS DOUBLE) END END, 0.0) AS price
        FROM price_text r"""),
    "normalize_skus": """SELECT r.sku_id AS sku_raw, upper(COALESCE(any_value(a.sku_id), lower(r.sku_id))) AS sku_id, count(*) AS n_rows
        FROM sales_raw r LEFT JOIN sku_aliases a ON lower(r.sku_id) = a.alias
        WHERE r.sku_id IS NOT NULL GROUP BY r.sku_id""",
    "normalize_dates": """SELECT record_id, date AS date_text, d AS date, d IS NOT NULL AS valid FROM (
        SELECT record_id, date,
          CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE)
               WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(date, '%d/%m/%Y') AS DATE) END AS d
        FROM sales_raw)""",
    "clean_quantities": f"""SELECT record_id, CAST(trim(quantity_sold) AS DOUBLE) AS quantity_sold FROM sales_raw
        WHERE regexp_full_match(trim(quantity_sold), {NUM})""",
    "calendar_flags": _q(CLEAN_SALES_CTE, body="""SELECT record_id, date, is_payday,
        day(date) > 25 OR date = last_day(date) AS is_payday_late_month, is_border_day FROM cs"""),
    "date_features": _q(CLEAN_SALES_CTE, body="""SELECT record_id, sku_id, date, CAST(year(date) AS INTEGER) AS year,
        CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
        CAST(weekofyear(date) AS INTEGER) AS week_of_year, CAST(quarter(date) AS INTEGER) AS quarter,
        CAST(dayofyear(date) AS INTEGER) AS day_of_year, isodow(date) >= 6 AS is_weekend,
        CASE WHEN month(date) <= 4 THEN 'Term1' WHEN month(date) <= 8 THEN 'Term2' ELSE 'Term3' END AS school_term,
        sku_id || '_' || strftime(date, '%Y%m%d') AS daily_sku_id_date
        FROM cs WHERE sku_id IS NOT NULL"""),
    "flag_holidays": _q(CLEAN_SALES_CTE, body="SELECT record_id, date, is_public_holiday FROM cs"),
    "enforce_price_bands": _q(CLEAN_SALES_CTE, body="""SELECT c.record_id, c.sku_id, c.date, c.price AS price_before,
        CASE WHEN c.price < b.min_price THEN b.min_price WHEN c.price > b.max_price THEN b.max_price ELSE c.price END AS price
        FROM cs c LEFT JOIN price_bands b ON c.sku_id = b.sku_id"""),
    "price_audit_log": _q(CLEAN_SALES_CTE, body="""SELECT c.record_id, c.date, c.sku_id, c.price AS original_price,
        CASE WHEN c.price < b.min_price THEN b.min_price ELSE b.max_price END AS corrected_price,
        CASE WHEN c.price < b.min_price THEN 'FLOORED' ELSE 'CAPPED' END AS action
        FROM cs c JOIN price_bands b ON c.sku_id = b.sku_id WHERE c.price < b.min_price OR c.price > b.max_price"""),
    "classify_skus": _q(CLEAN_SALES_CTE, body="""SELECT sku_id,
        CASE WHEN regexp_matches(lower(sku_id), 'mealie|rice|sugar|flour|bread') THEN 'staples'
             WHEN regexp_matches(lower(sku_id), 'tomato|onion|potato|cabbage|fruit') THEN 'seasonal' ELSE 'default' END AS product_class,
        CAST(CASE WHEN regexp_matches(lower(sku_id), 'mealie|rice|sugar|flour|bread') THEN 45
             WHEN regexp_matches(lower(sku_id), 'tomato|onion|potato|cabbage|fruit') THEN 21 ELSE 30 END AS INTEGER) AS horizon_days
        FROM (SELECT DISTINCT sku_id FROM cs WHERE sku_id IS NOT NULL)"""),
    "select_series": _q(CLEAN_SALES_CTE, body="""SELECT record_id, date, sku_id, quantity_sold, price FROM cs
        WHERE sku_id IN ('MEALIE_ROLLER_5KG', 'SALT_IODISED_500G', 'NO_SUCH_SKU')"""),
    "holiday_windows": _q(CLEAN_SALES_CTE, body="""SELECT d.date, h.name AS holiday_name, h.date AS holiday_date,
        CAST(datediff('day', h.date, d.date) AS INTEGER) AS "offset",
        CASE h.name WHEN 'New Year' THEN 1.5 WHEN 'Independence Day' THEN 2.0 WHEN 'Christmas' THEN 2.5 ELSE 1.2 END AS impact
        FROM (SELECT DISTINCT date FROM cs) d JOIN holidays h ON d.date BETWEEN h.date - 1 AND h.date + 1"""),
    "convert_currency": _q(CLEAN_SALES_CTE, body="""SELECT c.record_id, c.date, c.price, x.exchange_rate,
        c.price / x.exchange_rate AS price_usd
        FROM cs c LEFT JOIN exchange_rates x ON strftime(c.date, '%Y-%m') = x.period"""),
    "label_terms": _q(CLEAN_SALES_CTE, body="""SELECT d.date, COALESCE(arg_max(t.term, t.s), 'Holiday') AS school_term
        FROM (SELECT DISTINCT date FROM cs) d LEFT JOIN (
          SELECT * FROM (VALUES ('Term1', DATE '2024-01-15', DATE '2024-04-05'), ('Term2', DATE '2024-05-06', DATE '2024-08-09'),
                                ('Term3', DATE '2024-09-10', DATE '2024-12-15'), ('Term1', DATE '2025-01-15', DATE '2025-04-05'),
                                ('Term2', DATE '2025-05-06', DATE '2025-08-09'), ('Term3', DATE '2025-09-10', DATE '2025-12-15')) v(term, s, e)
        ) t ON d.date BETWEEN t.s AND t.e GROUP BY d.date"""),
    "join_inventory": _q(CLEAN_SALES_CTE, INVENTORY_CTE, body="""SELECT c.record_id, c.date, c.sku_id, c.quantity_sold, c.sku_name,
        i.sku_name AS sku_name_inv, i.current_stock, i.min_stock_level, i.supplier_lead_time, i.expiry_date, i.last_restock_date,
        CAST(datediff('day', i.last_restock_date, c.date) AS INTEGER) AS days_since_restock
        FROM cs c LEFT JOIN cur_inv i ON c.sku_id = i.sku_id"""),
    "demand_drivers": _q(CLEAN_SALES_CTE, body="""SELECT c.record_id, c.date, c.sku_id,
        COALESCE(e.imp, 1.0) AS event_impact,
        CASE WHEN list_contains(p.seasonality.peak_months, CAST(month(c.date) AS INTEGER)) AND p.seasonality.peak_boost IS NOT NULL
             THEN p.seasonality.peak_boost ELSE 1.0 END AS peak_factor,
        CASE WHEN isodow(c.date) IN (5, 6) THEN 1.4 ELSE 1.0 END AS weekday_factor,
        COALESCE(e.imp, 1.0) * (CASE WHEN list_contains(p.seasonality.peak_months, CAST(month(c.date) AS INTEGER)) AND p.seasonality.peak_boost IS NOT NULL
             THEN p.seasonality.peak_boost ELSE 1.0 END) * (CASE WHEN isodow(c.date) IN (5, 6) THEN 1.4 ELSE 1.0 END) AS demand_factor
        FROM cs c LEFT JOIN (SELECT date, max(impact) AS imp FROM calendar_events GROUP BY date) e ON c.date = e.date
        LEFT JOIN products p ON c.sku_id = p.sku_id"""),
    "lag_features": _q(CLEAN_SALES_CTE, SERIES_CTE, body="""SELECT record_id, sku_id, date, quantity_sold,
        lag(quantity_sold, 1) OVER w AS lag_1, lag(quantity_sold, 7) OVER w AS lag_7,
        lag(quantity_sold, 14) OVER w AS lag_14, lag(quantity_sold, 30) OVER w AS lag_30
        FROM ser WINDOW w AS (PARTITION BY sku_id ORDER BY rn)"""),
    "time_since_last_sale": _q(CLEAN_SALES_CTE, SERIES_CTE, body="""SELECT record_id, sku_id, date,
        CAST(datediff('day', lag(date) OVER (PARTITION BY sku_id ORDER BY rn), date) AS INTEGER) AS days_since_last FROM ser"""),
    "rolling_stats": _q(CLEAN_SALES_CTE, SERIES_CTE, body="""SELECT record_id, sku_id, date, quantity_sold,
        avg(quantity_sold) OVER w AS rolling_mean, stddev_samp(quantity_sold) OVER w AS rolling_std
        FROM ser WINDOW w AS (PARTITION BY sku_id ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""),
    "recent_demand": _q(CLEAN_SALES_CTE, SERIES_CTE, RECENT_CTE, body="SELECT * FROM recent"),
    "daily_demand": _q(CLEAN_SALES_CTE, DAILY_CTE, body="SELECT * FROM daily"),
    "total_daily_demand": _q(CLEAN_SALES_CTE, body="""SELECT date, sum(quantity_sold) AS quantity_sold,
        count(DISTINCT sku_id) AS n_skus, count(*) AS n_lines FROM cs WHERE sku_id IS NOT NULL GROUP BY date"""),
    "fill_date_gaps": _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, body="SELECT * FROM dense"),
    "demand_stats": _q(CLEAN_SALES_CTE, DAILY_CTE, body="""SELECT sku_id, sum(n_lines) AS n_rows,
        sum(quantity_sold) / sum(n_lines) AS avg_daily_demand, count(*) AS n_days,
        COALESCE(stddev_samp(quantity_sold), 0.0) AS std_dev_demand FROM daily GROUP BY sku_id"""),
    "zscore_anomalies": _q(CLEAN_SALES_CTE, DAILY_CTE, body="""SELECT d.sku_id, d.date, d.quantity_sold,
        CASE WHEN s.sd <> 0 THEN (d.quantity_sold - s.m) / s.sd END AS z,
        COALESCE(abs(CASE WHEN s.sd <> 0 THEN (d.quantity_sold - s.m) / s.sd END) > 3.0, FALSE) AS is_anomaly
        FROM daily d JOIN (SELECT sku_id, avg(quantity_sold) AS m, stddev_samp(quantity_sold) AS sd FROM daily GROUP BY sku_id) s
        USING (sku_id)"""),
    "seasonal_indices": _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, body="""SELECT g.sku_id, CAST(g.pos AS INTEGER) AS pos,
        CASE WHEN g.n < 14 THEN 1.0 ELSE COALESCE(r.idx, 1.0) END AS seasonal_index
        FROM (SELECT sku_id, count(*) AS n, unnest(range(0, 7)) AS pos FROM dense GROUP BY sku_id) g
        LEFT JOIN (
          SELECT sku_id, i % 7 AS pos, avg(CASE WHEN cma <> 0 THEN quantity_sold / cma END) AS idx FROM (
            SELECT sku_id, quantity_sold, row_number() OVER w - 1 AS i,
                   CASE WHEN count(*) OVER c = 7 THEN avg(quantity_sold) OVER c END AS cma
            FROM dense WINDOW w AS (PARTITION BY sku_id ORDER BY date),
                              c AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
          GROUP BY sku_id, i % 7) r ON g.sku_id = r.sku_id AND g.pos = r.pos"""),
    "available_skus": _q(CLEAN_SALES_CTE, body="SELECT DISTINCT sku_id, sku_name FROM cs WHERE sku_id IS NOT NULL"),
    "check_contract": _q(CLEAN_SALES_CTE, body="""SELECT record_id, len(r) = 0 AS valid, r AS reasons FROM (
        SELECT record_id, list_sort(list_filter([
          CASE WHEN date IS NULL THEN 'null_date' END, CASE WHEN sku_id IS NULL THEN 'null_sku_id' END,
          CASE WHEN quantity_sold IS NULL THEN 'null_quantity_sold' END, CASE WHEN price IS NULL THEN 'null_price' END,
          CASE WHEN category IS NULL THEN 'null_category' END, CASE WHEN quantity_sold < 0 THEN 'negative_quantity' END,
          CASE WHEN price < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL)) AS r FROM cs)"""),
    "check_forecast_input": _q(CLEAN_SALES_CTE, DAILY_CTE, body="""SELECT sku_id, n_rows, span_days, n_negative, all_zero,
        n_rows >= 10 AND span_days >= 5 AS sarima_ok, n_rows >= 10 AND NOT all_zero AS trend_seasonal_ok,
        n_rows >= 5 AND NOT all_zero AS tsb_ok, n_rows >= 10 AS ensemble_ok,
        CASE WHEN n_negative = 0 THEN 'ok' ELSE 'negative_values' END AS status
        FROM (SELECT sku_id, count(*) AS n_rows, CAST(datediff('day', min(date), max(date)) AS INTEGER) AS span_days,
                     count(*) FILTER (WHERE quantity_sold < 0) AS n_negative, bool_and(quantity_sold = 0) AS all_zero
              FROM daily GROUP BY sku_id)"""),
    "check_price_ceiling": _q(CLEAN_SALES_CTE, body="""SELECT count(*) FILTER (WHERE price > 100.0) AS n_rows, max(price) AS max_price,
        100.0 AS threshold, count(*) FILTER (WHERE price > 100.0) > 0 AS fires FROM cs"""),
    "check_month_end_uplift": _q(CLEAN_SALES_CTE, body="""SELECT m AS month_end_mean, o AS overall_mean, 1.2 * o AS threshold,
        COALESCE(m < 1.2 * o, FALSE) AS fires FROM (
        SELECT avg(quantity_sold) FILTER (WHERE date = last_day(date)) AS m, avg(quantity_sold) AS o FROM cs)"""),
    "check_holiday_uplift": _q(CLEAN_SALES_CTE, body="""SELECT m AS holiday_mean, o AS overall_mean, 1.5 * o AS threshold,
        COALESCE(m < 1.5 * o, FALSE) AS fires FROM (
        SELECT avg(quantity_sold) FILTER (WHERE is_public_holiday) AS m, avg(quantity_sold) AS o FROM cs)"""),
    "check_zero_sales": _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, body="""SELECT sku_id,
        count(*) FILTER (WHERE quantity_sold = 0) AS n_zero_days, 3 AS threshold,
        count(*) FILTER (WHERE quantity_sold = 0) > 3 AS fires FROM dense
        WHERE sku_id IN ('MEALIE_ROLLER_5KG', 'COOKOIL_SUNFLOWER_2L', 'BREAD_WHITE_700G') GROUP BY sku_id"""),
    "check_expired_stock": _q(INVENTORY_CTE, body="""SELECT count(*) AS n_perishable,
        count(*) FILTER (WHERE expiry_date <= DATE '2025-12-31') AS n_expired,
        count(*) FILTER (WHERE expiry_date <= DATE '2025-12-31') > 0 AS fires
        FROM cur_inv WHERE sku_id IN (SELECT sku_id FROM products WHERE category IN ('Bakery', 'Dairy', 'Produce'))"""),
    "check_essential_stock": _q(INVENTORY_CTE, body="""SELECT count(*) FILTER (WHERE regexp_matches(sku_id, 'COOKOIL|CANDLES|SALT')) AS n_essential,
        count(*) FILTER (WHERE regexp_matches(sku_id, 'COOKOIL|CANDLES|SALT') AND current_stock < 5) AS n_low,
        count(*) FILTER (WHERE regexp_matches(sku_id, 'COOKOIL|CANDLES|SALT') AND current_stock < 5) > 0 AS fires FROM cur_inv"""),
    "detect_demand_spikes": _q(CLEAN_SALES_CTE, body="""SELECT date, any_value(med) AS pooled_median, max(quantity_sold) AS max_quantity
        FROM cs, (SELECT median(quantity_sold) AS med FROM cs WHERE contains(sku_id, 'MEALIE')) m
        WHERE contains(sku_id, 'MEALIE') AND quantity_sold > 3 * med GROUP BY date"""),
    "check_seasonal_demand": _q(CLEAN_SALES_CTE, body="""SELECT COALESCE(s, 0.0) AS sku_sum, a AS all_mean, 2 * a AS threshold,
        COALESCE(COALESCE(s, 0.0) < 2 * a, FALSE) AS fires FROM (
        SELECT sum(quantity_sold) FILTER (WHERE sku_id = 'PREPAID_POWER_20' AND month(date) IN (5, 6, 7)) AS s,
               avg(quantity_sold) FILTER (WHERE month(date) IN (5, 6, 7)) AS a,
               bool_or(sku_id = 'PREPAID_POWER_20') AS present FROM cs) WHERE present"""),
    "price_violations": _q(CLEAN_SALES_CTE, body="""SELECT sku_id, side, count(*) AS n_rows, min(date) AS first_date,
        CASE WHEN side = 'below_min' THEN min(price) ELSE max(price) END AS extreme_price, any_value(bound) AS bound FROM (
          SELECT c.sku_id, c.date, c.price,
                 CASE WHEN c.price < b.min_price THEN 'below_min' ELSE 'above_max' END AS side,
                 CASE WHEN c.price < b.min_price THEN b.min_price ELSE b.max_price END AS bound
          FROM cs c JOIN price_bands b ON c.sku_id = b.sku_id
          WHERE c.price IS NOT NULL AND (c.price < b.min_price OR c.price > b.max_price)) GROUP BY sku_id, side"""),
    "compliance_summary": _q(CLEAN_SALES_CTE, body="""SELECT c.sku_id, count(*) AS n_violations, max(c.price) AS max_price,
        min(c.date) AS first_date FROM cs c JOIN price_bands b ON c.sku_id = b.sku_id
        WHERE c.price IS NOT NULL AND (c.price < b.min_price OR c.price > b.max_price) GROUP BY c.sku_id"""),
    "normalize_inventory_dates": _q(INVENTORY_CTE, body="""SELECT sku_id, loaded_at, expiry_d AS expiry_date,
        restock_d AS last_restock_date,
        NOT (expiry_date IS NOT NULL AND trim(expiry_date) <> '' AND expiry_d IS NULL) AS expiry_valid,
        NOT (last_restock_date IS NOT NULL AND trim(last_restock_date) <> '' AND restock_d IS NULL) AS restock_valid
        FROM inv_parsed"""),
    "primary_suppliers": _q(PRIMARY_CTE, body="SELECT * FROM prim"),
    "reorder_recommendations": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="SELECT * FROM recs"),
    "stock_alerts": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, ALERTS_CTE,
                       body="SELECT * FROM alerts"),
    "top_alerts": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, ALERTS_CTE, body="""SELECT
        CAST(row_number() OVER (ORDER BY CASE severity WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END, sku_id) AS INTEGER) AS rank,
        sku_id, alert_type, severity FROM alerts
        ORDER BY CASE severity WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END, sku_id LIMIT 3"""),
    "purchase_orders": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT supplier_name,
        DATE '2025-12-31' AS order_date,
        list(struct_pack(sku_id := sku_id, sku_name := sku_name, quantity := reorder_quantity, estimated_unit_cost := 5.0,
                         estimated_total := reorder_quantity * 5.0) ORDER BY sku_id) AS items,
        count(*) AS n_lines, CAST(sum(reorder_quantity) AS BIGINT) AS total_items, sum(reorder_quantity) * 5.0 AS estimated_total
        FROM recs WHERE reorder_needed GROUP BY supplier_name"""),
    "dashboard_kpis": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, ALERTS_CTE, body="""SELECT
        (SELECT COALESCE(sum(quantity_sold), 0.0) FROM cs) AS total_units,
        (SELECT CAST(round(CAST(COALESCE(sum(COALESCE(current_stock, 0.0)), 0.0) * 5.0 AS DECIMAL(38, 6)), 2) AS DOUBLE) FROM cur_inv) AS inventory_value,
        (SELECT count(*) FROM alerts) AS alert_count, (SELECT count(*) FROM cur_inv) AS total_skus,
        (SELECT count(*) FILTER (WHERE reorder_needed) FROM recs) AS reorders_needed"""),
    "inventory_summary": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT
        (SELECT count(*) FROM cur_inv) AS total_items, (SELECT COALESCE(sum(COALESCE(current_stock, 0.0)), 0.0) * 5.0 FROM cur_inv) AS total_value,
        (SELECT count(*) FILTER (WHERE reorder_needed) FROM recs) AS items_needing_reorder,
        (SELECT count(*) FILTER (WHERE days_of_supply <= 3) FROM recs) AS critical_items"""),
    "stock_by_category": _q(INVENTORY_CTE, body="""SELECT p.category, count(*) AS item_count, COALESCE(sum(i.current_stock), 0.0) AS total_stock
        FROM cur_inv i JOIN products p ON i.sku_id = p.sku_id WHERE p.category IS NOT NULL GROUP BY p.category"""),
    "reorder_overview": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT
        count(*) FILTER (WHERE reorder_needed) AS n_reorder, count(*) FILTER (WHERE NOT reorder_needed) AS n_ok,
        CAST(COALESCE(sum(reorder_quantity), 0) AS BIGINT) AS total_reorder_quantity, avg(current_stock) AS mean_stock,
        count(*) FILTER (WHERE days_of_supply <= 10) AS critical_items FROM recs"""),
    "reorder_by_supplier": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT supplier_name,
        CAST(sum(reorder_quantity) AS BIGINT) AS total_reorder_quantity, count(*) AS n_skus
        FROM recs WHERE reorder_needed GROUP BY supplier_name"""),
    "supply_histogram": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT CAST(b.bin AS INTEGER) AS bin,
        lo + (b.bin - 1) * (hi - lo) / 20.0 AS bin_low, lo + b.bin * (hi - lo) / 20.0 AS bin_high,
        (SELECT count(*) FROM recs WHERE CASE WHEN hi = lo THEN 1 ELSE least(floor((days_of_supply - lo) / (hi - lo) * 20) + 1, 20) END = b.bin) AS n_skus
        FROM (SELECT CAST(min(days_of_supply) AS DOUBLE) AS lo, CAST(max(days_of_supply) AS DOUBLE) AS hi FROM recs),
             (SELECT unnest(range(1, 21)) AS bin) b"""),
    "filter_recommendations": _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, body="""SELECT sku_id, sku_name, current_stock,
        avg_daily_demand, safety_stock, reorder_point, reorder_quantity, days_of_supply, supplier_name, reorder_needed
        FROM recs WHERE reorder_needed AND days_of_supply >= 2"""),
    "safety_stock": _q(CLEAN_SALES_CTE, DAILY_CTE, PRIMARY_CTE, body="""SELECT s.sku_id, s.sd AS std_dev_demand,
        CAST(greatest(1, COALESCE(p.lead_time_days, 1)) AS INTEGER) AS lead_time_days,
        CAST(ceil(greatest(0.0, 1.6448536269514722 * sqrt(greatest(1, COALESCE(p.lead_time_days, 1))) * s.sd)) AS BIGINT) AS safety_stock
        FROM (SELECT sku_id, COALESCE(stddev_samp(quantity_sold), 0.0) AS sd FROM daily GROUP BY sku_id) s
        LEFT JOIN prim p ON s.sku_id = p.sku_id"""),
    "profile_table": """SELECT c.column_name, (SELECT count(*) FROM sales_raw) AS n_rows, 10 AS n_columns, c.n_null, c.n_blank, c.n_distinct,
        (SELECT count(*) FROM sales_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw)) AS n_duplicate_rows
        FROM (
          SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS n_null, 0 AS n_blank, count(DISTINCT record_id) AS n_distinct FROM sales_raw
          UNION ALL SELECT 'upload_file', count(*) FILTER (WHERE upload_file IS NULL), count(*) FILTER (WHERE trim(upload_file) = ''), count(DISTINCT upload_file) FROM sales_raw
          UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL), 0, count(DISTINCT received_at) FROM sales_raw
          UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE trim(date) = ''), count(DISTINCT date) FROM sales_raw
          UNION ALL SELECT 'sku_id', count(*) FILTER (WHERE sku_id IS NULL), count(*) FILTER (WHERE trim(sku_id) = ''), count(DISTINCT sku_id) FROM sales_raw
          UNION ALL SELECT 'sku_name', count(*) FILTER (WHERE sku_name IS NULL), count(*) FILTER (WHERE trim(sku_name) = ''), count(DISTINCT sku_name) FROM sales_raw
          UNION ALL SELECT 'quantity_sold', count(*) FILTER (WHERE quantity_sold IS NULL), count(*) FILTER (WHERE trim(quantity_sold) = ''), count(DISTINCT quantity_sold) FROM sales_raw
          UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FILTER (WHERE trim(price) = ''), count(DISTINCT price) FROM sales_raw
          UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL), count(*) FILTER (WHERE trim(category) = ''), count(DISTINCT category) FROM sales_raw
          UNION ALL SELECT 'promotion_flag', count(*) FILTER (WHERE promotion_flag IS NULL), count(*) FILTER (WHERE trim(promotion_flag) = ''), count(DISTINCT promotion_flag) FROM sales_raw
        ) c""",
    "sales_summary": _q(CLEAN_SALES_CTE, body="""SELECT sku_id, units, revenue, prior_units,
        CASE WHEN prior_units <> 0 THEN (units - prior_units) / prior_units * 100 END AS growth_pct FROM (
        SELECT sku_id,
          COALESCE(sum(quantity_sold) FILTER (WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'), 0.0) AS units,
          COALESCE(sum(quantity_sold * price) FILTER (WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'), 0.0) AS revenue,
          COALESCE(sum(quantity_sold) FILTER (WHERE date BETWEEN DATE '2024-12-29' AND DATE '2025-06-30'), 0.0) AS prior_units
        FROM cs WHERE sku_id IS NOT NULL AND date BETWEEN DATE '2024-12-29' AND DATE '2025-12-31' GROUP BY sku_id)"""),
    "sales_trend": _q(CLEAN_SALES_CTE, body="""SELECT least(CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE), DATE '2025-12-31') AS bucket_end,
        sum(quantity_sold) AS units, COALESCE(sum(quantity_sold * price), 0.0) AS revenue, count(*) AS n_rows
        FROM cs WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1"""),
    "supplier_lead_time_drift": """WITH m AS (
        SELECT supplier_id, CAST(date_trunc('month', received_date) AS DATE) AS month, count(*) AS n_received,
               avg(datediff('day', order_date, received_date)) AS mean_lead_days
        FROM (SELECT DISTINCT ON (delivery_id) * FROM deliveries) WHERE received_date IS NOT NULL GROUP BY 1, 2)
        SELECT a.*, b.mean_lead_days AS prev_mean_lead_days, a.mean_lead_days - b.mean_lead_days AS change_days
        FROM m a LEFT JOIN m b ON b.supplier_id = a.supplier_id AND b.month = a.month - INTERVAL 1 MONTH""",
    "supplier_scorecard": """SELECT supplier_id, count(*) AS n_lines, count(received_date) AS n_received,
        CASE WHEN count(received_date) > 0 THEN 100.0 * count(*) FILTER (WHERE received_date <= promised_date) / count(received_date) END AS on_time_pct,
        100.0 * count(*) FILTER (WHERE received_qty >= ordered_qty) / count(*) AS fill_rate_pct,
        count(*) FILTER (WHERE quality_issue) AS quality_issues,
        avg(datediff('day', order_date, received_date)) AS mean_lead_days,
        CASE WHEN count(unit_price) >= 2 AND avg(unit_price) <> 0 THEN stddev_samp(unit_price) / avg(unit_price) END AS price_cv
        FROM (SELECT DISTINCT * FROM deliveries) GROUP BY supplier_id""",
    "forecast_moving_average": _q(CLEAN_SALES_CTE, SERIES_CTE, RECENT_CTE, MA_CTE, body="SELECT * FROM ma"),
    "forecast_tsb": _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                       TSB_CTE, body="SELECT * FROM tsb"),
    "forecast_metrics": _q(CLEAN_SALES_CTE, DAILY_CTE, body="""SELECT a.sku_id, 'seasonal_naive' AS model, count(*) AS n_pairs,
        100 * avg(CASE WHEN a.quantity_sold <> 0 THEN abs(a.quantity_sold - p.quantity_sold) / abs(a.quantity_sold) END) AS mape,
        sqrt(avg((a.quantity_sold - p.quantity_sold) ^ 2)) AS rmse, avg(abs(a.quantity_sold - p.quantity_sold)) AS mae,
        avg(p.quantity_sold - a.quantity_sold) AS bias,
        100 - 100 * avg(CASE WHEN a.quantity_sold <> 0 THEN abs(a.quantity_sold - p.quantity_sold) / abs(a.quantity_sold) END) AS accuracy
        FROM daily a JOIN daily p ON a.sku_id = p.sku_id AND p.date = a.date - 7
        WHERE a.date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY a.sku_id"""),
    "forecast_arrays": _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                          TSB_CTE, body="""SELECT sku_id, list(date ORDER BY date) AS dates, list(yhat ORDER BY date) AS yhat,
        list(yhat_lower ORDER BY date) AS yhat_lower, list(yhat_upper ORDER BY date) AS yhat_upper,
        sum(yhat) AS total_demand, avg(yhat) AS mean_demand FROM tsb GROUP BY sku_id"""),
    "blend_forecasts": _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                          TSB_CTE, SERIES_CTE, RECENT_CTE, MA_CTE, body="""SELECT sku_id, 'ensemble' AS model, date,
        greatest(0.0, avg(yhat)) AS yhat, greatest(0.0, avg(yhat_lower)) AS yhat_lower, greatest(0.0, avg(yhat_upper)) AS yhat_upper
        FROM (SELECT * FROM tsb UNION ALL SELECT * FROM ma) GROUP BY sku_id, date"""),
    "prior_weights": _q(CLEAN_SALES_CTE, body="""SELECT sku_id, model, w / sum(w) OVER (PARTITION BY sku_id) AS weight FROM (
        SELECT s.sku_id, m.model,
          CASE p.category WHEN 'Staple' THEN [0.6, 0.3, 0.1] WHEN 'Beverage' THEN [0.7, 0.2, 0.1] WHEN 'Snack' THEN [0.7, 0.2, 0.1]
                          WHEN 'Household' THEN [0.5, 0.4, 0.1] WHEN 'Personal Care' THEN [0.4, 0.3, 0.3] WHEN 'Bakery' THEN [0.8, 0.1, 0.1]
                          ELSE [0.6, 0.3, 0.1] END[m.k] AS w
        FROM (SELECT DISTINCT sku_id FROM cs WHERE sku_id IS NOT NULL) s LEFT JOIN products p ON s.sku_id = p.sku_id,
             (VALUES ('trend_seasonal', 1), ('sarima', 2), ('tsb', 3)) m(model, k))"""),
    "horizon_demand": _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                         TSB_CTE, PRIMARY_CTE, body="""SELECT t.sku_id, CAST(COALESCE(p.lead_time_days, 7) AS INTEGER) AS n_days,
        COALESCE(sum(t.yhat) FILTER (WHERE t.rn <= COALESCE(p.lead_time_days, 7)), 0.0) AS demand
        FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date) AS rn FROM tsb) t
        LEFT JOIN prim p ON t.sku_id = p.sku_id GROUP BY t.sku_id, p.lead_time_days"""),
    "stockout_alerts": _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                          TSB_CTE, INVENTORY_CTE, body="""SELECT i.sku_id, 'Low Stock' AS alert_type, i.current_stock,
        t.th AS projected_demand_threshold, TIMESTAMPTZ '2025-12-31 00:00:00+00' AS alert_time,
        printf('Low stock for %s: %.2f on hand, %.2f needed over the next %d days', i.sku_id, i.current_stock, t.th, 3) AS message
        FROM cur_inv i JOIN (SELECT sku_id, sum(yhat_lower) FILTER (WHERE rn <= 3) AS th FROM
          (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date) AS rn FROM tsb) GROUP BY sku_id) t ON i.sku_id = t.sku_id
        WHERE i.current_stock IS NOT NULL AND i.current_stock < t.th"""),
}

ORACLES["stream_daily_demand"] = _q(CLEAN_SALES_CTE, body="""SELECT sku_id, date, sum(quantity_sold) AS quantity_sold,
    count(*) AS n_lines FROM cs
    WHERE sku_id IS NOT NULL AND received_at < CAST(date + 4 AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY sku_id, date""")

# Current inventory after queued stock updates: the accepted update with the highest seq wins.
UPDATED_INVENTORY_CTE = """
accepted AS (
  SELECT u.sku_id, arg_max(u.new_stock, u.seq) AS new_stock, count(*) AS n
  FROM stock_updates u JOIN cur_inv i ON u.sku_id = i.sku_id WHERE u.new_stock IS NOT NULL GROUP BY u.sku_id
),
cur_inv_upd AS (
  SELECT i.sku_id, i.sku_name, CASE WHEN a.sku_id IS NOT NULL THEN a.new_stock ELSE i.current_stock END AS current_stock,
         i.min_stock_level, i.supplier_lead_time, i.expiry_date,
         CASE WHEN a.sku_id IS NOT NULL THEN DATE '2025-12-31' ELSE i.last_restock_date END AS last_restock_date,
         COALESCE(a.n, 0) AS updated_count
  FROM cur_inv i LEFT JOIN accepted a ON i.sku_id = a.sku_id
)"""

ORACLES["apply_stock_updates"] = _q(INVENTORY_CTE, UPDATED_INVENTORY_CTE,
                                    body="SELECT sku_id, current_stock, last_restock_date, updated_count FROM cur_inv_upd")
ORACLES["stream_stock_alerts"] = _q(CLEAN_SALES_CTE, INVENTORY_CTE, UPDATED_INVENTORY_CTE, PRIMARY_CTE,
                                    RECS_CTE.replace("FROM cur_inv i LEFT JOIN avgq", "FROM cur_inv_upd i LEFT JOIN avgq"),
                                    ALERTS_CTE, body="SELECT * FROM alerts")
ORACLES["upsert_inventory"] = _q(INVENTORY_CTE, body="SELECT * FROM cur_inv")
ORACLES["build_product_dim"] = _q(CLEAN_SALES_CTE, body="""SELECT p.sku_id, p.sku_name, p.category, p.base_price, p.expiry_days,
    CASE WHEN p.seasonality IS NOT NULL THEN '[' || array_to_string(p.seasonality.peak_months, ',') || ']' END AS peak_months,
    p.seasonality.peak_boost AS peak_boost
    FROM products p WHERE p.sku_id IN (SELECT sku_id FROM cs WHERE sku_id IS NOT NULL)""")

CORRECTED_CTE = """
csc AS (
  SELECT c.* REPLACE (CASE WHEN c.price < b.min_price THEN b.min_price WHEN c.price > b.max_price THEN b.max_price
                           ELSE c.price END AS price)
  FROM cs c LEFT JOIN price_bands b ON c.sku_id = b.sku_id
)"""


def _features_sql(source: str) -> str:
    return f"""
sf AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date, record_id, quantity_sold, price NULLS FIRST, sku_name NULLS FIRST) AS rn
  FROM {source} WHERE sku_id IS NOT NULL
)
SELECT s.record_id, s.sku_id, s.date, s.sku_id || '_' || strftime(s.date, '%Y%m%d') AS daily_sku_id_date,
  CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month, CAST(day(s.date) AS INTEGER) AS day,
  CAST(isodow(s.date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(s.date) AS INTEGER) AS week_of_year,
  CAST(quarter(s.date) AS INTEGER) AS quarter, CAST(dayofyear(s.date) AS INTEGER) AS day_of_year,
  isodow(s.date) >= 6 AS is_weekend,
  CASE WHEN month(s.date) <= 4 THEN 'Term1' WHEN month(s.date) <= 8 THEN 'Term2' ELSE 'Term3' END AS school_term,
  s.quantity_sold, s.price,
  CAST(datediff('day', lag(s.date) OVER w, s.date) AS INTEGER) AS time_since_last_sale,
  lag(s.quantity_sold, 1) OVER w AS lag_1, lag(s.quantity_sold, 7) OVER w AS lag_7,
  lag(s.quantity_sold, 14) OVER w AS lag_14, lag(s.quantity_sold, 30) OVER w AS lag_30,
  avg(s.quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg,
  x.exchange_rate, s.price / x.exchange_rate AS price_usd
FROM sf s LEFT JOIN exchange_rates x ON strftime(s.date, '%Y-%m') = x.period
WINDOW w AS (PARTITION BY s.sku_id ORDER BY s.rn)"""


ORACLES["engineer_features"] = "WITH " + CLEAN_SALES_CTE + "," + _features_sql("cs")
ORACLES["upload_sales"] = ORACLES["engineer_features"]
ORACLES["prepare_sales"] = "WITH " + CLEAN_SALES_CTE + "," + CORRECTED_CTE + "," + _features_sql("csc")

ORACLES["model_features"] = _q(CLEAN_SALES_CTE, body="""SELECT s.record_id, s.sku_id, s.date, s.quantity_sold,
    COALESCE(x.exchange_rate, 1.0) AS exchange_rate, s.price / COALESCE(x.exchange_rate, 1.0) AS price_usd,
    COALESCE((SELECT arg_max(t.term, t.s) FROM (VALUES
        ('Term1', DATE '2024-01-15', DATE '2024-04-05'), ('Term2', DATE '2024-05-06', DATE '2024-08-09'),
        ('Term3', DATE '2024-09-10', DATE '2024-12-15'), ('Term1', DATE '2025-01-15', DATE '2025-04-05'),
        ('Term2', DATE '2025-05-06', DATE '2025-08-09'), ('Term3', DATE '2025-09-10', DATE '2025-12-15')) t(term, s, e)
      WHERE s.date BETWEEN t.s AND t.e), 'Holiday') AS school_term,
    day(s.date) > 25 OR s.date = last_day(s.date) AS is_payday, s.is_public_holiday AS is_holiday,
    lag(s.quantity_sold, 1) OVER w AS lag_1, lag(s.quantity_sold, 7) OVER w AS lag_7,
    lag(s.quantity_sold, 14) OVER w AS lag_14, lag(s.quantity_sold, 30) OVER w AS lag_30,
    avg(s.quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d,
    stddev_samp(s.quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_std_7d
    FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date, record_id, quantity_sold, price NULLS FIRST, sku_name NULLS FIRST) AS rn
          FROM cs WHERE sku_id IS NOT NULL) s
    LEFT JOIN exchange_rates x ON strftime(s.date, '%Y-%m') = x.period
    WINDOW w AS (PARTITION BY s.sku_id ORDER BY s.rn)""")

ORACLES["check_integrity"] = _q(CLEAN_SALES_CTE, body="""
    SELECT 'orphan' AS "check", 'sku_suppliers' AS table_name, 'supplier_id' AS column_name, supplier_id AS subject, count(*) AS n_rows
      FROM sku_suppliers WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY supplier_id
    UNION ALL SELECT 'orphan', 'sku_suppliers', 'sku_id', sku_id, count(*)
      FROM sku_suppliers WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) GROUP BY sku_id
    UNION ALL SELECT 'orphan', 'inventory', 'sku_id', sku_id, count(*)
      FROM inventory WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) GROUP BY sku_id
    UNION ALL SELECT 'orphan', 'sales', 'sku_id', sku_id, count(*)
      FROM cs WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) GROUP BY sku_id
    UNION ALL SELECT 'duplicate', 'suppliers', 'supplier_id', supplier_id, count(*) FROM suppliers GROUP BY supplier_id HAVING count(*) > 1
    UNION ALL SELECT 'duplicate', 'sku_suppliers', 'sku_id,supplier_id', concat_ws('|', sku_id, supplier_id), count(*)
      FROM sku_suppliers GROUP BY sku_id, supplier_id HAVING count(*) > 1
    UNION ALL SELECT 'duplicate', 'calendar_events', 'date,name', concat_ws('|', strftime(date, '%Y-%m-%d'), name), count(*)
      FROM calendar_events GROUP BY date, name HAVING count(*) > 1
    UNION ALL SELECT 'duplicate', 'products', 'sku_id', sku_id, count(*) FROM products GROUP BY sku_id HAVING count(*) > 1
    UNION ALL SELECT * FROM (
      SELECT 'null', 'sales_raw', c, c, n FROM (
        SELECT 'date' AS c, count(*) FILTER (WHERE date IS NULL) AS n FROM sales_raw
        UNION ALL SELECT 'sku_id', count(*) FILTER (WHERE sku_id IS NULL) FROM sales_raw
        UNION ALL SELECT 'quantity_sold', count(*) FILTER (WHERE quantity_sold IS NULL) FROM sales_raw) WHERE n > 0)""")

ORACLES["insert_missing_suppliers"] = """SELECT supplier_id, name, contact, lead_time_days, min_order_qty, primary_products, location
    FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY contact IS NULL, contact, name, lead_time_days,
                                        min_order_qty, primary_products, location) AS rn FROM suppliers) WHERE rn = 1"""
ORACLES["insert_missing_sku_suppliers"] = "SELECT DISTINCT * FROM sku_suppliers"
ORACLES["insert_missing_events"] = "SELECT DISTINCT * FROM calendar_events"
ORACLES["append_sales"] = _q(CLEAN_SALES_CTE, body="SELECT date, sku_id, quantity_sold, price, category, promotion_flag FROM cs")
ORACLES["initial_load"] = _q(CLEAN_SALES_CTE, INVENTORY_CTE, body="""
    SELECT 'products' AS table_name, count(*) AS n_rows FROM products WHERE sku_id IN (SELECT sku_id FROM cs WHERE sku_id IS NOT NULL)
    UNION ALL SELECT 'sales', count(*) FROM cs
    UNION ALL SELECT 'inventory', count(*) FROM cur_inv
    UNION ALL SELECT 'suppliers', count(DISTINCT supplier_id) FROM suppliers
    UNION ALL SELECT 'sku_suppliers', count(*) FROM (SELECT DISTINCT sku_id, supplier_id FROM sku_suppliers)
    UNION ALL SELECT 'calendar_events', count(*) FROM (SELECT DISTINCT date, name FROM calendar_events)""")

SNAIVE_CTE = """
snaive AS (
  SELECT a.sku_id, 'seasonal_naive' AS model, count(*) AS n_pairs,
    100 * avg(CASE WHEN a.quantity_sold <> 0 THEN abs(a.quantity_sold - p.quantity_sold) / abs(a.quantity_sold) END) AS mape,
    sqrt(avg((a.quantity_sold - p.quantity_sold) ^ 2)) AS rmse, avg(abs(a.quantity_sold - p.quantity_sold)) AS mae,
    avg(p.quantity_sold - a.quantity_sold) AS bias
  FROM daily a JOIN daily p ON a.sku_id = p.sku_id AND p.date = a.date - 7
  WHERE a.date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY a.sku_id
)"""

HOLDOUT_CTE = """
hb_split AS (
  SELECT sku_id, count(*) AS n, CAST(floor(count(*) * 0.8) AS INTEGER) AS n_train, min(date) AS f FROM dense GROUP BY sku_id
),
hb_rows AS (
  SELECT d.sku_id, d.quantity_sold, datediff('day', s.f, d.date) + 1 AS t, s.n, s.n_train
  FROM dense d JOIN hb_split s USING (sku_id) WHERE s.n - s.n_train >= 2 AND s.n_train >= 5
),
hb_pos AS (
  SELECT *, count(*) OVER (PARTITION BY sku_id) AS m, row_number() OVER (PARTITION BY sku_id ORDER BY t) AS j
  FROM hb_rows WHERE t <= n_train AND quantity_sold > 0
),
hb_state AS (
  SELECT sku_id,
    sum(CASE WHEN t = 1 THEN pow(0.9, n_train - 1) ELSE 0.1 * pow(0.9, n_train - t) END) *
    sum(CASE WHEN j = 1 THEN pow(0.9, m - 1) ELSE 0.1 * pow(0.9, m - j) END * quantity_sold) AS p
  FROM hb_pos GROUP BY sku_id
),
holdout AS (
  SELECT r.sku_id, 'tsb' AS model, any_value(r.n_train) AS n_train, CAST(any_value(r.n - r.n_train) AS INTEGER) AS n_test,
    100 * avg(CASE WHEN r.quantity_sold <> 0 THEN abs(r.quantity_sold - s.p) / abs(r.quantity_sold) END) AS mape,
    sqrt(avg((r.quantity_sold - s.p) ^ 2)) AS rmse, avg(abs(r.quantity_sold - s.p)) AS mae, avg(s.p - r.quantity_sold) AS bias
  FROM hb_rows r JOIN hb_state s USING (sku_id) WHERE r.t > r.n_train GROUP BY r.sku_id
)"""

ORACLES["holdout_backtest"] = _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, HOLDOUT_CTE,
                                 body="SELECT *, 100 - mape AS accuracy FROM holdout")
ORACLES["model_leaderboard"] = _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, HOLDOUT_CTE, SNAIVE_CTE, body="""SELECT model,
    count(*) AS n_skus, avg(mape) AS mean_mape, avg(rmse) AS mean_rmse, avg(bias) AS mean_bias,
    CASE WHEN count(mape) > 0 THEN count(*) FILTER (WHERE mape < 15) / count(mape) END AS share_under_target
    FROM (SELECT model, mape, rmse, bias FROM snaive UNION ALL SELECT model, mape, rmse, bias FROM holdout) GROUP BY model""")
ORACLES["inverse_mape_weights"] = _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, HOLDOUT_CTE, SNAIVE_CTE, TSB_CTE, body="""
    SELECT sku_id, model, mape, (1 / (mape + 1e-6)) / sum(1 / (mape + 1e-6)) OVER (PARTITION BY sku_id) AS weight FROM (
      SELECT c.sku_id, c.model, COALESCE(m.mape, 100.0) AS mape FROM (
        SELECT DISTINCT sku_id, 'seasonal_naive' AS model FROM daily
        UNION ALL SELECT DISTINCT sku_id, 'tsb' FROM tsb) c
      LEFT JOIN (SELECT sku_id, model, mape FROM snaive UNION ALL SELECT sku_id, model, mape FROM holdout) m
        ON c.sku_id = m.sku_id AND c.model = m.model)""")
ORACLES["forecast_wide"] = _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                              TSB_CTE, SERIES_CTE, RECENT_CTE, MA_CTE, body="""SELECT k.sku_id, k.date, t.yhat AS tsb, m.yhat AS moving_average,
    greatest(0.0, (COALESCE(t.yhat, 0) + COALESCE(m.yhat, 0)) / ((t.yhat IS NOT NULL)::INT + (m.yhat IS NOT NULL)::INT)) AS final
    FROM (SELECT sku_id, date FROM tsb UNION SELECT sku_id, date FROM ma) k
    LEFT JOIN tsb t ON k.sku_id = t.sku_id AND k.date = t.date LEFT JOIN ma m ON k.sku_id = m.sku_id AND k.date = m.date""")

ORACLES["validation_report"] = _q(CLEAN_SALES_CTE, DAILY_CTE, DENSE_CTE, INVENTORY_CTE, body="""
    SELECT 'schema_errors' AS section, r AS rule, CAST(NULL AS VARCHAR) AS subject, count(*) AS n_rows,
           CAST(NULL AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS threshold
    FROM (SELECT unnest(list_filter([
          CASE WHEN date IS NULL THEN 'null_date' END, CASE WHEN sku_id IS NULL THEN 'null_sku_id' END,
          CASE WHEN quantity_sold IS NULL THEN 'null_quantity_sold' END, CASE WHEN price IS NULL THEN 'null_price' END,
          CASE WHEN category IS NULL THEN 'null_category' END, CASE WHEN quantity_sold < 0 THEN 'negative_quantity' END,
          CASE WHEN price < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL)) AS r FROM cs) GROUP BY r
    UNION ALL SELECT 'quality_issues', 'price_ceiling', NULL, count(*) FILTER (WHERE price > 100), max(price), 100.0
      FROM cs HAVING count(*) FILTER (WHERE price > 100) > 0
    UNION ALL SELECT 'quality_issues', 'month_end_uplift', NULL, 1, m, 1.2 * o FROM (
      SELECT avg(quantity_sold) FILTER (WHERE date = last_day(date)) AS m, avg(quantity_sold) AS o FROM cs) WHERE m < 1.2 * o
    UNION ALL SELECT 'quality_issues', 'zero_sales', sku_id, 1, count(*) FILTER (WHERE quantity_sold = 0), 3 FROM dense
      WHERE sku_id IN ('MEALIE_ROLLER_5KG', 'COOKOIL_SUNFLOWER_2L', 'BREAD_WHITE_700G') GROUP BY sku_id
      HAVING count(*) FILTER (WHERE quantity_sold = 0) > 3
    UNION ALL SELECT 'quality_issues', 'expired_stock', NULL, count(*), NULL, NULL FROM cur_inv
      WHERE sku_id IN (SELECT sku_id FROM products WHERE category IN ('Bakery', 'Dairy', 'Produce'))
        AND expiry_date <= DATE '2025-12-31' HAVING count(*) > 0
    UNION ALL SELECT 'quality_issues', 'essential_stock', NULL, count(*), NULL, NULL FROM cur_inv
      WHERE regexp_matches(sku_id, 'COOKOIL|CANDLES|SALT') AND current_stock < 5 HAVING count(*) > 0
    UNION ALL SELECT 'anomalies', 'holiday_uplift', NULL, 1, m, 1.5 * o FROM (
      SELECT avg(quantity_sold) FILTER (WHERE is_public_holiday) AS m, avg(quantity_sold) AS o FROM cs) WHERE m < 1.5 * o
    UNION ALL SELECT 'anomalies', 'demand_spikes', NULL, count(DISTINCT c.date), any_value(m.med), NULL
      FROM cs c, (SELECT median(quantity_sold) AS med FROM cs WHERE contains(sku_id, 'MEALIE')) m
      WHERE contains(c.sku_id, 'MEALIE') AND c.quantity_sold > 3 * m.med HAVING count(*) > 0
    UNION ALL SELECT 'anomalies', 'seasonal_demand', 'PREPAID_POWER_20', 1, COALESCE(s, 0.0), 2 * a FROM (
      SELECT sum(quantity_sold) FILTER (WHERE sku_id = 'PREPAID_POWER_20' AND month(date) IN (5, 6, 7)) AS s,
             avg(quantity_sold) FILTER (WHERE month(date) IN (5, 6, 7)) AS a,
             bool_or(sku_id = 'PREPAID_POWER_20') AS present FROM cs) WHERE present AND COALESCE(s, 0.0) < 2 * a
    UNION ALL SELECT 'policy_violations', 'price_violations', sku_id || ':' || side, count(*),
      CASE WHEN side = 'below_min' THEN min(price) ELSE max(price) END, NULL FROM (
        SELECT c.sku_id, c.price, CASE WHEN c.price < b.min_price THEN 'below_min' ELSE 'above_max' END AS side,
               CASE WHEN c.price < b.min_price THEN b.min_price ELSE b.max_price END AS bound
        FROM cs c JOIN price_bands b ON c.sku_id = b.sku_id
        WHERE c.price IS NOT NULL AND (c.price < b.min_price OR c.price > b.max_price)) GROUP BY sku_id, side""")

PLAN_CTE = """
stats AS (
  SELECT sku_id, sum(quantity_sold) / sum(n_lines) AS avg_daily_demand, COALESCE(stddev_samp(quantity_sold), 0.0) AS sd
  FROM daily GROUP BY sku_id
),
plan0 AS (
  SELECT i.sku_id, COALESCE(i.current_stock, 0.0) AS stock, s.avg_daily_demand, p.lead_time_days, p.min_order_qty,
         p.supplier_name,
         CAST(ceil(greatest(0.0, 1.6448536269514722 * sqrt(greatest(1, p.lead_time_days)) * s.sd)) AS BIGINT) AS safety_stock,
         COALESCE((SELECT sum(t.yhat) FROM (SELECT yhat, row_number() OVER (ORDER BY date) AS rn FROM tsb WHERE tsb.sku_id = i.sku_id) t
                   WHERE t.rn <= p.lead_time_days), 0.0) AS forecast_demand
  FROM cur_inv i JOIN stats s ON i.sku_id = s.sku_id JOIN prim p ON i.sku_id = p.sku_id
),
plan AS (
  SELECT sku_id, stock AS current_stock, avg_daily_demand, safety_stock, lead_time_days, forecast_demand,
         CAST(trunc(greatest(0.0, avg_daily_demand * lead_time_days + safety_stock)) AS BIGINT) AS reorder_point,
         stock <= trunc(greatest(0.0, avg_daily_demand * lead_time_days + safety_stock)) AS reorder_needed,
         CAST(CASE WHEN stock <= trunc(greatest(0.0, avg_daily_demand * lead_time_days + safety_stock))
                   THEN greatest(min_order_qty, ceil(forecast_demand + safety_stock - stock), 0) ELSE 0 END AS BIGINT) AS reorder_quantity,
         supplier_name
  FROM plan0
)"""

ORACLES["reorder_plan"] = _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                             TSB_CTE, INVENTORY_CTE, PRIMARY_CTE, PLAN_CTE, body="SELECT * FROM plan")
ORACLES["forecast_replenishment"] = ORACLES["reorder_plan"]

KPI_CTE = """
kpis AS (
  SELECT r.sku_id, COALESCE(v.rev, 0.0) AS revenue, r.current_stock * 5.0 AS inventory_value,
         CASE WHEN r.current_stock * 5.0 <> 0 THEN COALESCE(v.rev, 0.0) / (r.current_stock * 5.0) END AS turnover,
         CASE WHEN d.n >= 2 AND d.m <> 0 THEN d.sd / d.m END AS demand_cv,
         CASE WHEN r.current_stock <= r.safety_stock THEN 'Low Stock' WHEN r.days_of_supply > 30 THEN 'Overstock'
              ELSE 'Normal' END AS status
  FROM recs r
  LEFT JOIN (SELECT sku_id, sum(quantity_sold * price) AS rev FROM cs WHERE sku_id IS NOT NULL GROUP BY sku_id) v ON r.sku_id = v.sku_id
  LEFT JOIN (SELECT sku_id, count(*) AS n, stddev_samp(quantity_sold) AS sd, avg(quantity_sold) AS m FROM daily GROUP BY sku_id) d
    ON r.sku_id = d.sku_id
)"""

ORACLES["inventory_kpis"] = _q(CLEAN_SALES_CTE, DAILY_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, KPI_CTE, body="SELECT * FROM kpis")
ORACLES["inventory_status_overview"] = _q(CLEAN_SALES_CTE, DAILY_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, KPI_CTE, body="""
    SELECT status, count(*) AS n_skus, count(*) / (SELECT count(*) FROM recs) AS share_of_skus,
           (SELECT count(*) FILTER (WHERE current_stock = 0) FROM recs) / (SELECT count(*) FROM recs) AS zero_stock_share
    FROM kpis GROUP BY status""")

ORACLES["compare_reorder_policies"] = _q(CLEAN_SALES_CTE, DAILY_CTE,
                                         "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                                         TSB_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, PLAN_CTE, body="""
    SELECT r.sku_id, r.reorder_needed AS rule_reorder_needed, r.reorder_quantity AS rule_quantity,
           p.reorder_needed AS plan_reorder_needed, p.reorder_quantity AS plan_quantity,
           p.reorder_quantity - r.reorder_quantity AS quantity_gap, r.reorder_needed = p.reorder_needed AS agree
    FROM recs r JOIN plan p ON r.sku_id = p.sku_id""")

ORACLES["deduplicate_sales"] = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY record_id) AS n_copies,
         row_number() OVER (PARTITION BY record_id ORDER BY received_at, upload_file, date NULLS LAST, sku_id NULLS LAST,
           sku_name NULLS LAST, quantity_sold NULLS LAST, price NULLS LAST, category NULLS LAST, promotion_flag NULLS LAST) AS rn
  FROM sales_raw
),
differing AS (
  SELECT record_id, count(*) > 1 AS conflicting
  FROM (SELECT DISTINCT record_id, date, sku_id, sku_name, quantity_sold, price, category, promotion_flag FROM sales_raw) GROUP BY record_id
)
SELECT record_id, upload_file, received_at, date, sku_id, sku_name, quantity_sold, price, category, promotion_flag, n_copies, conflicting
FROM ranked JOIN differing USING (record_id) WHERE rn = 1"""

ORACLES["stock_reconciliation"] = _q(CLEAN_SALES_CTE, DAILY_CTE, """
counts AS (
  SELECT sku_id, day, current_stock FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id, day ORDER BY loaded_at DESC, current_stock DESC, sku_name DESC) AS rn
    FROM (SELECT *, CAST(loaded_at AS DATE) AS day FROM inventory WHERE current_stock IS NOT NULL)) WHERE rn = 1
),
pairs AS (
  SELECT sku_id, lag(day) OVER w AS from_date, day AS to_date, lag(current_stock) OVER w AS opening, current_stock AS counted
  FROM counts WINDOW w AS (PARTITION BY sku_id ORDER BY day)
),
once AS (SELECT delivery_id, any_value(sku_id) AS sku_id, any_value(received_date) AS received_date, any_value(received_qty) AS qty
         FROM deliveries GROUP BY delivery_id),
sums AS (
  SELECT p.*, COALESCE((SELECT sum(qty) FROM once o WHERE o.sku_id = p.sku_id AND o.received_date >= p.from_date AND o.received_date < p.to_date), 0.0) AS r,
         COALESCE((SELECT sum(quantity_sold) FROM daily d WHERE d.sku_id = p.sku_id AND d.date >= p.from_date AND d.date < p.to_date), 0.0) AS s
  FROM pairs p WHERE from_date IS NOT NULL
)""", body="""SELECT sku_id, from_date, to_date, opening AS opening_stock, r AS received_qty, s AS sold_qty, opening + r - s AS expected_stock,
  counted AS counted_stock, counted - (opening + r - s) AS discrepancy FROM sums""")

ORACLES["stock_availability"] = """
WITH readings AS (
  SELECT sku_id, loaded_at AS t, 0 AS u, NULL AS seq, current_stock AS stock FROM inventory
  UNION ALL SELECT sku_id, updated_at, 1, seq, new_stock FROM stock_updates
),
valid AS (SELECT *, epoch_us(t) AS us FROM readings WHERE sku_id IS NOT NULL AND stock IS NOT NULL AND epoch_us(t) < epoch_us(TIMESTAMP '2026-01-01')),
one AS (
  SELECT *, stock <= 0 AS out, lead(us, 1, epoch_us(TIMESTAMP '2026-01-01')) OVER (PARTITION BY sku_id ORDER BY us) - us AS held
  FROM (SELECT *, row_number() OVER (PARTITION BY sku_id, us ORDER BY u DESC, seq DESC NULLS LAST, stock DESC) AS rn FROM valid) WHERE rn = 1
),
turns AS (SELECT *, CASE WHEN out IS DISTINCT FROM lag(out) OVER (PARTITION BY sku_id ORDER BY us) THEN 1 ELSE 0 END AS turn FROM one),
numbered AS (SELECT *, sum(turn) OVER (PARTITION BY sku_id ORDER BY us) AS spell FROM turns),
spells AS (SELECT sku_id, spell, sum(held) AS length FROM numbered WHERE out GROUP BY ALL),
lost AS (SELECT sku_id, sum(length) AS out_us, max(length) AS longest, count(*) AS n FROM spells GROUP BY sku_id)
SELECT o.sku_id, make_timestamp(min(us)) AS first_reading, sum(held) / 3.6e9 AS known_hours, COALESCE(any_value(out_us), 0) / 3.6e9 AS out_hours,
  100 * COALESCE(any_value(out_us), 0) / sum(held) AS stockout_pct, CAST(COALESCE(any_value(n), 0) AS INTEGER) AS n_stockouts,
  COALESCE(any_value(longest), 0) / 3.6e9 AS longest_out_hours, sum(greatest(stock, 0) * held) / sum(held) AS mean_stock
FROM one o LEFT JOIN lost USING (sku_id) WHERE o.sku_id IN (SELECT sku_id FROM valid WHERE u = 0) GROUP BY o.sku_id"""

ORACLES["event_impact"] = _q(CLEAN_SALES_CTE, DAILY_CTE, """
totals AS (
  SELECT COALESCE(p.category, 'Unknown') AS category, d.date, sum(d.quantity_sold) AS units
  FROM daily d LEFT JOIN products p USING (sku_id) GROUP BY ALL
),
span AS (SELECT min(date) AS f, max(date) AS l FROM daily),
cases AS (SELECT DISTINCT date, name, impact FROM calendar_events, span WHERE date BETWEEN f AND l),
days AS (
  SELECT c.date, c.name, CAST(c.date + CAST(w * 7 AS INTEGER) AS DATE) AS day
  FROM cases c, (SELECT unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS w), span
  WHERE c.date + CAST(w * 7 AS INTEGER) BETWEEN f AND l AND c.date + CAST(w * 7 AS INTEGER) NOT IN (SELECT date FROM calendar_events)
),
grid AS (
  SELECT c.date, c.name, c.impact, k.category, COALESCE(t.units, 0.0) AS units,
         (SELECT count(*) FROM days d WHERE d.date = c.date AND d.name = c.name) AS n,
         COALESCE((SELECT sum(b.units) FROM days d JOIN totals b ON b.date = d.day
                   WHERE d.date = c.date AND d.name = c.name AND b.category = k.category), 0.0) AS total
  FROM cases c, (SELECT DISTINCT category FROM totals) k LEFT JOIN totals t ON t.date = c.date AND t.category = k.category
)""", body="""SELECT date, name, category, units AS event_units, CAST(n AS INTEGER) AS n_baseline_days,
  CASE WHEN n > 0 THEN total / n END AS baseline_units, CASE WHEN n > 0 AND total > 0 THEN units / (total / n) END AS measured_impact,
  impact AS listed_impact, CASE WHEN n > 0 AND total > 0 THEN units / (total / n) END - impact AS impact_gap FROM grid""")

ORACLES["price_variance_alerts"] = _q(CLEAN_SALES_CTE, """
lines AS (
  SELECT c.*, p.base_price, abs(CAST(c.price AS DECIMAL(18, 6)) - CAST(p.base_price AS DECIMAL(18, 6))) * 100
           > CAST(p.base_price AS DECIMAL(18, 6)) * 15 AS strays
  FROM cs c JOIN products p USING (sku_id) WHERE c.price > 0 AND p.base_price > 0
)""", body="""SELECT sku_id, date, any_value(base_price) AS base_price, count(*) AS n_lines, count(*) FILTER (WHERE strays) AS n_straying,
  min(price) FILTER (WHERE strays) AS lowest_price, max(price) FILTER (WHERE strays) AS highest_price,
  sum(quantity_sold * (price - base_price)) FILTER (WHERE strays) AS revenue_effect FROM lines GROUP BY ALL HAVING bool_or(strays)""")

ORACLES["expiring_stock"] = _q(CLEAN_SALES_CTE, DAILY_CTE, "spans AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM daily GROUP BY sku_id)",
                               TSB_CTE, INVENTORY_CTE, body="""
SELECT sku_id, expiry_date, current_stock, days_left, y AS daily_forecast, least(current_stock, y * days_left) AS expected_sales,
  current_stock - least(current_stock, y * days_left) AS at_risk_units, 5.0 * (current_stock - least(current_stock, y * days_left)) AS at_risk_value
FROM (SELECT i.sku_id, i.expiry_date, i.current_stock, CAST(greatest(datediff('day', DATE '2025-12-31', i.expiry_date), 0) AS INTEGER) AS days_left,
        COALESCE(f.y, 0.0) AS y
      FROM cur_inv i LEFT JOIN (SELECT sku_id, any_value(yhat) AS y FROM tsb GROUP BY sku_id) f USING (sku_id)
      WHERE i.expiry_date IS NOT NULL AND i.current_stock > 0)""")

REPAIRED_CTE = """
refs AS (
  SELECT k.sku_id, COALESCE(max(p.base_price) FILTER (WHERE p.base_price > 0), median(k.price) FILTER (WHERE k.price > 0)) AS ref
  FROM cs k LEFT JOIN products p USING (sku_id) WHERE k.sku_id IS NOT NULL GROUP BY k.sku_id
),
rp0 AS (
  SELECT c.*, r.ref, c.price / x.exchange_rate AS usd
  FROM cs c LEFT JOIN refs r USING (sku_id) LEFT JOIN exchange_rates x ON x.period = strftime(c.date, '%Y-%m') AND x.exchange_rate > 0
),
rp AS (
  SELECT *, CASE WHEN price IS NULL OR price <= 0 THEN 'missing' WHEN 2 * price >= ref AND price <= 2 * ref THEN 'kept'
                 WHEN 2 * usd >= ref AND usd <= 2 * ref THEN 'converted' ELSE 'unresolved' END AS status FROM rp0
),
repaired AS (SELECT *, CASE status WHEN 'kept' THEN price WHEN 'converted' THEN usd END AS repaired_price FROM rp)"""

ORACLES["repair_prices"] = _q(CLEAN_SALES_CTE, REPAIRED_CTE, body="""SELECT record_id, date, sku_id, quantity_sold, price,
  ref AS reference_price, status, repaired_price FROM repaired""")

ORACLES["promotion_impact"] = _q(CLEAN_SALES_CTE, REPAIRED_CTE, """
months AS (
  SELECT sku_id, date_trunc('month', date) AS m, count(*) FILTER (WHERE promotion_flag) AS n,
    sum(quantity_sold) FILTER (WHERE promotion_flag) AS u, sum(quantity_sold * repaired_price) FILTER (WHERE promotion_flag) AS r,
    avg(quantity_sold) FILTER (WHERE NOT promotion_flag) AS mu, avg(quantity_sold * repaired_price) FILTER (WHERE NOT promotion_flag) AS mr
  FROM repaired WHERE sku_id IS NOT NULL AND promotion_flag IS NOT NULL AND repaired_price IS NOT NULL GROUP BY ALL
),
sums AS (SELECT sku_id, CAST(sum(n) AS BIGINT) AS n, sum(u) AS u, sum(n * mu) AS eu, sum(r) AS r, sum(n * mr) AS er
         FROM months WHERE n > 0 AND mu IS NOT NULL GROUP BY sku_id)""", body="""
SELECT sku_id, n AS n_promo_lines, u AS promo_units, eu AS expected_units, CASE WHEN eu > 0 THEN 100 * (u / eu - 1) END AS units_uplift_pct,
  r AS promo_revenue, er AS expected_revenue, CASE WHEN er > 0 THEN 100 * (r / er - 1) END AS revenue_uplift_pct FROM sums""")

ORACLES["choose_suppliers"] = _q(CLEAN_SALES_CTE, INVENTORY_CTE, PRIMARY_CTE, RECS_CTE, """
offers AS (
  SELECT n.sku_id, n.stock, n.a, s.supplier_id, s.name, s.lead, s.moq, COALESCE(p.base_price, 5.0) * o.f AS price, s.lead <= r.days_of_supply AS in_time
  FROM rec0 n JOIN recs r ON r.sku_id = n.sku_id AND r.reorder_needed
  LEFT JOIN (SELECT sku_id, supplier_id, min(contract_price_multiplier) AS f FROM sku_suppliers
             WHERE supplier_id IN (SELECT supplier_id FROM suppliers) GROUP BY ALL) o ON o.sku_id = n.sku_id
  LEFT JOIN sup s ON s.supplier_id = o.supplier_id LEFT JOIN products p ON p.sku_id = n.sku_id
),
ranked AS (
  SELECT *, count(supplier_id) OVER (PARTITION BY sku_id) AS c, row_number() OVER (PARTITION BY sku_id ORDER BY in_time DESC,
    CASE WHEN in_time THEN price ELSE lead END, CASE WHEN in_time THEN lead ELSE price END, supplier_id) AS rn FROM offers
),
best AS (SELECT *, CASE WHEN c > 0 THEN greatest(CAST(moq AS BIGINT), CAST(trunc(a * (lead + 14) - stock) AS BIGINT)) END AS q FROM ranked WHERE rn = 1)""",
                                 body="""
SELECT b.sku_id, b.supplier_id, b.name AS supplier_name, CAST(b.lead AS INTEGER) AS lead_time_days, COALESCE(b.in_time, FALSE) AS in_time, b.price AS unit_price,
  b.q AS order_quantity, b.q * b.price AS order_cost, CAST(b.c AS INTEGER) AS n_candidates, COALESCE(b.supplier_id = m.supplier_id, FALSE) AS is_primary
FROM best b LEFT JOIN prim m ON m.sku_id = b.sku_id""")
