"""DuckDB SQL equivalents of the queries in ``queries.series``."""

from tillcast.queries.sales_sql import CLEAN_ROWS, SERIES_ROWS

SCALED_ROWS = f"""{SERIES_ROWS},
scalers AS (
    SELECT sku_id, count(*) AS row_count, avg(units_sold) AS mean_units,
        if(min(units_sold) = max(units_sold), 1, stddev_pop(units_sold)) AS scale
    FROM clean GROUP BY sku_id HAVING count(*) >= 20
),
scaled AS (SELECT *, (units_sold - mean_units) / scale AS z FROM series JOIN scalers USING (sku_id))
"""

SERIES_ELIGIBILITY = f"""
WITH {CLEAN_ROWS},
lines AS (SELECT sku_id, count(DISTINCT line_id) AS line_count FROM retail_sales GROUP BY sku_id),
kept AS (SELECT sku_id, count(*) AS n FROM clean GROUP BY sku_id)
SELECT sku_id, line_count, line_count >= 30 AS passes_gate, coalesce(n, 0) AS clean_rows,
    clean_rows >= 20 AS trains, clean_rows >= 28 AS gets_forecast,
    if(trains, clean_rows - 14, 0) AS window_count
FROM lines LEFT JOIN kept USING (sku_id) WHERE sku_id IS NOT NULL
"""

SERIES_ATTRIBUTES = f"""
WITH {SERIES_ROWS},
totals AS (
    SELECT sku_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS row_count,
        count(DISTINCT [store_id]) AS stores, avg(units_sold) AS avg_daily_units
    FROM clean GROUP BY sku_id
)
SELECT sku_id, sku_name, category, unit_price, first_date, last_date, row_count, stores,
    avg_daily_units
FROM series JOIN totals USING (sku_id) WHERE pos = 1
"""

FIT_SCALERS = f"WITH {SCALED_ROWS} SELECT * FROM scalers"

STANDARDIZE = f"""
WITH {SCALED_ROWS}
SELECT line_id, sku_id, sale_date, units_sold, z FROM scaled
"""

HISTORY_TAIL = f"""
WITH {SERIES_ROWS}
SELECT sku_id, list(struct_pack(sale_date, units := units_sold) ORDER BY pos) AS history
FROM series WHERE pos > n - 60 GROUP BY sku_id
"""

TRAINING_WINDOWS = f"""
WITH {SCALED_ROWS}
SELECT line_id, sku_id, pos, sale_date, list(z) OVER w AS x, z AS y
FROM scaled
WINDOW w AS (PARTITION BY sku_id ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY pos > 14
"""

SPLIT_WINDOWS_POOLED = f"""
WITH {SERIES_ROWS}
SELECT line_id, sku_id, pos, row_number() OVER (ORDER BY sku_id, pos) AS pooled_pos,
    pooled_pos <= 4 * count(*) OVER () // 5 AS is_train
FROM series WHERE n >= 20 AND pos > 14
"""

SPLIT_WINDOWS_TEMPORAL = f"""
WITH {SERIES_ROWS}
SELECT sku_id, 4 * (n - 14) // 5 AS train_windows, n - 14 - train_windows AS test_windows,
    lag(sale_date) OVER (PARTITION BY sku_id ORDER BY pos) AS last_train_date,
    line_id AS first_test_line_id, sale_date AS first_test_date
FROM series WHERE n >= 20 QUALIFY pos = 15 + train_windows
"""

HOLDOUT_SPLIT = f"""
WITH {SERIES_ROWS},
scalers AS (
    SELECT sku_id, avg(units_sold) AS mean_units,
        if(min(units_sold) = max(units_sold), 1, stddev_pop(units_sold)) AS scale
    FROM series WHERE n >= 28 AND pos <= n - 14 GROUP BY sku_id
)
SELECT line_id, sku_id, pos, units_sold, pos > n - 14 AS is_holdout,
    (units_sold - mean_units) / scale AS z
FROM series JOIN scalers USING (sku_id)
"""
