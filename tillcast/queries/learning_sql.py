"""DuckDB reference SQL for the exactly reproducible queries in ``queries.learning``."""

from tillcast.queries.sales_sql import CLEAN_ROWS

FIT_SKU_SMOOTHING = f"""
WITH RECURSIVE {CLEAN_ROWS},
sku_days AS MATERIALIZED (
    SELECT sku_id, sum(units_sold) AS units, count(*) OVER (PARTITION BY sku_id) AS day_count,
        row_number() OVER (PARTITION BY sku_id ORDER BY sale_date) AS day_no
    FROM clean GROUP BY sku_id, sale_date
),
smoothed AS (
    SELECT sku_id, day_count, day_no, unnest(range(1, 10)) / 10 AS alpha, 0::DOUBLE AS sse,
        units AS forecast_units
    FROM sku_days WHERE day_no = 1
    UNION ALL
    SELECT d.sku_id, d.day_count, d.day_no, alpha, sse + (units - forecast_units) ** 2,
        forecast_units + alpha * (units - forecast_units)
    FROM smoothed s JOIN sku_days d ON d.sku_id = s.sku_id AND d.day_no = s.day_no + 1
),
near_best AS (
    SELECT * FROM smoothed WHERE day_no = day_count
    QUALIFY sse <= min(sse) OVER (PARTITION BY sku_id) + 0.000001
)
SELECT sku_id, day_count, alpha, sse, forecast_units
FROM near_best QUALIFY alpha = min(alpha) OVER (PARTITION BY sku_id)
"""
