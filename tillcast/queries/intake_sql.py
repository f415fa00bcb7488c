"""DuckDB reference SQL for the till line queries in ``queries.intake``."""

_PARSE_NUMBERS_SQL = ", ".join(
    rf"""CASE WHEN regexp_full_match({name}_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast({name}_text AS DOUBLE))
        THEN try_cast({name}_text AS DOUBLE) END AS given_{name}"""
    for name in ("price", "units", "revenue", "promo")
)

TYPED_TILL_LINES = rf"""
parsed AS (
    SELECT DISTINCT *, {_PARSE_NUMBERS_SQL}, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS day_text
    FROM till_lines
),
typed AS (
    SELECT till_line_id,
        CASE WHEN regexp_full_match(day_text,
                    '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){{2}})?')
                THEN try_strptime(day_text[:10], '%Y-%m-%d')
            WHEN regexp_full_match(day_text, '\d{{4}}/\d\d?/\d\d?')
                THEN try_strptime(day_text, '%Y/%m/%d')
            WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{{4}}')
                THEN try_strptime(day_text, '%m/%d/%Y')
        END::DATE AS sale_date,
        store_id, sku_id, sku_name, category,
        coalesce(given_price, 100) AS unit_price, given_units AS units_sold,
        round_even(coalesce(given_revenue, units_sold * unit_price) * 100, 0) / 100 AS revenue,
        coalesce(try_cast(trunc(given_promo) AS INT), 0) AS promo_flag,
        CASE WHEN sale_date IS NULL THEN 'bad_date'
            WHEN units_sold IS NULL THEN 'bad_units' END AS problem,
        received_at
    FROM parsed
),
usable AS (SELECT * FROM typed WHERE problem IS NULL AND sku_id IS NOT NULL AND units_sold >= 0)"""

TYPE_TILL_LINES = f"WITH {TYPED_TILL_LINES} SELECT * EXCLUDE (received_at) FROM typed"

AGGREGATE_TILL_DAILY = f"""
WITH {TYPED_TILL_LINES}
SELECT sale_date, store_id, sku_id, sku_name, category, unit_price, sum(units_sold) AS units_sold,
    sum(revenue) AS revenue, max(promo_flag) AS promo_flag, count(*) AS line_count
FROM usable GROUP BY ALL
"""

VALIDATE_VALUES = f"""
WITH {TYPED_TILL_LINES}
SELECT store_id, count(*) AS row_count, count(*) - count(sale_date) AS bad_dates,
    count(*) - count(units_sold) AS bad_units
FROM typed GROUP BY store_id
"""

INGEST_PROFILE = f"""
WITH {TYPED_TILL_LINES}
SELECT store_id, count(*) AS row_count, count(DISTINCT sku_id) AS skus,
    min(sale_date) AS date_min, max(sale_date) AS date_max
FROM typed GROUP BY store_id
"""
