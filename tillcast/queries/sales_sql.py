"""DuckDB SQL equivalents of the queries in ``queries.sales``."""

CLEAN_ROWS = """
clean AS (
    SELECT * FROM retail_sales
    WHERE sale_date IS NOT NULL AND sku_id IS NOT NULL AND isfinite(units_sold) AND units_sold >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, sku_id ORDER BY line_id) = 1
)"""

SERIES_ROWS = f"""{CLEAN_ROWS},
series AS (
    SELECT *,
        row_number() OVER (PARTITION BY sku_id ORDER BY sale_date, store_id NULLS FIRST) AS pos,
        count(*) OVER (PARTITION BY sku_id) AS n
    FROM clean
)"""

SALES_COLUMNS = """
    sale_date, store_id, sku_id, sku_name, category, unit_price, units_sold, revenue, promo_flag"""

TRAILING_FEATURES = """
    lag(units_sold, 1, 0) OVER w AS lag_1,
    lag(units_sold, 7, 0) OVER w AS lag_7,
    avg(units_sold) OVER (w ROWS 6 PRECEDING) AS roll_7_mean,
    coalesce(stddev_samp(units_sold) OVER (w ROWS 6 PRECEDING), 0) AS roll_7_std"""

ETL_DAILY_FEATURES = f"""
WITH {SERIES_ROWS}
SELECT line_id, {SALES_COLUMNS}, {TRAILING_FEATURES},
    (dayofweek(sale_date) + 1)::INT AS dow, weekofyear(sale_date)::INT AS weekofyear
FROM series WINDOW w AS (PARTITION BY sku_id ORDER BY pos)
"""

ETL_SKU_SUMMARY = f"""
WITH {CLEAN_ROWS}
SELECT sku_id, sku_name, category, unit_price, sum(units_sold) AS total_units,
    sum(revenue) AS total_revenue, avg(units_sold) AS avg_daily_units, max(sale_date) AS last_date
FROM clean GROUP BY ALL
"""

ETL_PROFILE = f"""
WITH {CLEAN_ROWS}
SELECT (SELECT count(*) FROM retail_sales) AS rows_read, count(*) AS rows_in,
    count(*) AS feature_rows, count(DISTINCT (sku_id, sku_name, category, unit_price)) AS skus,
    count(DISTINCT sku_id) AS distinct_skus, min(sale_date) AS date_min, max(sale_date) AS date_max
FROM clean
"""

CLEANING_AUDIT = f"""
WITH {CLEAN_ROWS},
dropped AS (
    SELECT line_id, sale_date, store_id, sku_id, units_sold, count(*) AS deliveries,
        CASE WHEN sale_date IS NULL THEN 'no_date'
            WHEN sku_id IS NULL THEN 'no_sku'
            WHEN units_sold IS NULL OR NOT isfinite(units_sold) THEN 'bad_units'
            WHEN units_sold < 0 THEN 'negative_units'
            ELSE 'repeated_key' END AS reason
    FROM retail_sales ANTI JOIN clean USING (line_id) GROUP BY ALL
)
SELECT d.line_id, reason, deliveries, k.line_id AS kept_line_id,
    CASE WHEN reason = 'repeated_key' THEN d.units_sold END AS dropped_units,
    d.units_sold != k.units_sold AS conflicting
FROM dropped d LEFT JOIN clean k ON reason = 'repeated_key' AND k.sale_date = d.sale_date
    AND k.sku_id = d.sku_id AND k.store_id IS NOT DISTINCT FROM d.store_id
"""

SALES_CSV_HANDOFF = f"""
WITH {CLEAN_ROWS}
SELECT line_id, sale_date, nullif(store_id, '') AS store_id, nullif(sku_id, '') AS sku_id,
    nullif(sku_name, '') AS sku_name, nullif(category, '') AS category,
    unit_price, units_sold, revenue, promo_flag
FROM clean
"""

STORE_SERIES_FEATURES = f"""
WITH {CLEAN_ROWS}
SELECT line_id, sale_date, store_id, sku_id, units_sold, {TRAILING_FEATURES},
    (sale_date - lag(sale_date) OVER w)::INT AS gap_days
FROM clean WINDOW w AS (PARTITION BY sku_id, store_id ORDER BY sale_date)
"""

CALENDAR_DAY_FEATURES = f"""
WITH {CLEAN_ROWS},
calendar AS (
    SELECT sku_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM clean GROUP BY sku_id
),
filled AS (
    SELECT sku_id, sale_date, count(line_id) AS store_rows,
        coalesce(sum(units_sold), 0) AS units_sold
    FROM calendar LEFT JOIN clean USING (sku_id, sale_date) GROUP BY ALL
)
SELECT *, {TRAILING_FEATURES}, isodow(sale_date)::INT AS iso_dow
FROM filled WINDOW w AS (PARTITION BY sku_id ORDER BY sale_date)
"""

TOP_SELLERS_RECENT_DEMAND = f"""
WITH {SERIES_ROWS},
skus AS (
    SELECT sku_id, round_even(sum(coalesce(revenue, 0)) * 100, 0) / 100 AS total_revenue,
        sum(units_sold) AS total_units, max(sale_date) AS last_date,
        avg(units_sold) FILTER (pos > n - 7) AS recent_mean
    FROM series GROUP BY sku_id
)
SELECT sku_id, row_number() OVER w AS place, total_revenue,
    sum(total_revenue) OVER w / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share,
    total_units, last_date, recent_mean
FROM skus WINDOW w AS (ORDER BY total_revenue DESC, sku_id)
"""

WEEKLY_SALES_ROLLUP = f"""
WITH {CLEAN_ROWS},
dated AS (SELECT *, date_trunc('week', sale_date)::DATE AS week_start FROM clean)
SELECT CASE grouping(category, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'category'
        ELSE 'week' END AS grain,
    week_start, category, store_id, count(*) AS row_count, count(DISTINCT sku_id) AS skus,
    sum(units_sold) AS units_sold, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(units_sold) FILTER (promo_flag > 0), 0) AS promo_units
FROM dated GROUP BY week_start, ROLLUP (category, store_id)
"""

PROMO_UPLIFT = f"""
WITH {CLEAN_ROWS},
compared AS (
    SELECT *, avg(units_sold) FILTER (coalesce(promo_flag, 0) <= 0)
        OVER (PARTITION BY sku_id, store_id, dayofweek(sale_date)) AS baseline
    FROM clean
)
SELECT sku_id, count(*) AS promo_rows, count(baseline) AS compared_rows,
    coalesce(sum(units_sold) FILTER (baseline IS NOT NULL), 0) AS promo_units,
    coalesce(sum(baseline), 0) AS baseline_units,
    promo_units / nullif(baseline_units, 0) - 1 AS uplift
FROM compared WHERE promo_flag > 0 GROUP BY sku_id
"""

PRICE_PERIODS = f"""
WITH {CLEAN_ROWS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, store_id ORDER BY sale_date)
        - row_number() OVER (PARTITION BY sku_id, store_id, unit_price ORDER BY sale_date) AS island
    FROM clean WHERE unit_price IS NOT NULL
),
periods AS (
    SELECT sku_id, store_id, unit_price, island, min(sale_date) AS valid_from,
        count(*) AS row_count, avg(units_sold) AS avg_daily_units
    FROM islands GROUP BY ALL
)
SELECT sku_id, store_id, (row_number() OVER w)::INT AS period_no, unit_price,
    lag(unit_price) OVER w AS previous_price, valid_from, lead(valid_from) OVER w AS valid_to,
    row_count, avg_daily_units
FROM periods WINDOW w AS (PARTITION BY sku_id, store_id ORDER BY valid_from)
"""

DEMAND_SPIKES = f"""
WITH {CLEAN_ROWS}
SELECT line_id, sale_date, store_id, sku_id, units_sold,
    avg(units_sold) OVER w AS prior_mean, stddev_samp(units_sold) OVER w AS prior_std,
    CASE WHEN units_sold > prior_mean THEN 'spike' ELSE 'drop' END AS direction,
    coalesce(promo_flag > 0, false) AS on_promo
FROM clean
WINDOW w AS (PARTITION BY sku_id, store_id ORDER BY sale_date
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 7 AND abs(units_sold - prior_mean) > 3 * prior_std + 0.000001
"""

MERGE_SALES_CORRECTIONS = f"""
WITH {CLEAN_ROWS},
winners AS (
    SELECT * FROM sales_corrections
    WHERE sale_date IS NOT NULL AND sku_id IS NOT NULL
        AND (change_kind = 'void'
            OR change_kind = 'put' AND isfinite(units_sold) AND units_sold >= 0)
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, sku_id
        ORDER BY issued_at DESC, correction_id DESC) = 1
),
applied AS (
    SELECT w.*, c.line_id FROM winners w LEFT JOIN clean c ON c.sale_date = w.sale_date
        AND c.sku_id = w.sku_id AND c.store_id IS NOT DISTINCT FROM w.store_id
)
SELECT {SALES_COLUMNS}, 'kept' AS origin, line_id, NULL::BIGINT AS correction_id
FROM clean ANTI JOIN applied USING (line_id)
UNION ALL
SELECT {SALES_COLUMNS}, if(line_id IS NULL, 'inserted', 'replaced'), line_id, correction_id
FROM applied WHERE change_kind = 'put'
"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {SERIES_ROWS}
SELECT line_id, sale_date, store_id, sku_id, units_sold, {TRAILING_FEATURES},
    date_trunc('month', received_at)::DATE AS batch_month
FROM series WINDOW w AS (PARTITION BY sku_id ORDER BY pos)
"""
