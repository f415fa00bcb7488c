"""DuckDB reference SQL for ``queries.monitoring``."""

from tillcast.queries.planning_sql import FORECAST_POINTS, RECORD_METRICS
from tillcast.queries.sales_sql import CLEAN_ROWS, SERIES_ROWS

MATCHED_POINTS = f"""{CLEAN_ROWS}, {FORECAST_POINTS},
matched AS (
    SELECT run_date, sku_id, p.category, step, units, sum(units_sold) AS actual,
        max(coalesce(promo_flag, 0)) > 0 AS on_promo
    FROM forecast_points p JOIN clean USING (sku_id, sale_date) GROUP BY ALL
)"""

POINT_ERRORS = (
    "avg(abs(units - actual)) AS mae, sqrt(avg((units - actual) ** 2)) AS rmse"
)

FORECAST_VS_ACTUAL = f"""
WITH {MATCHED_POINTS}, {RECORD_METRICS}
SELECT run_date, sku_id, count(actual)::INT AS matched_days, sum(units) AS forecast_units,
    sum(actual) AS actual_units, {POINT_ERRORS}, holdout_mae
FROM figures LEFT JOIN matched USING (run_date, sku_id) GROUP BY run_date, sku_id, holdout_mae
"""

ERROR_BY_STEP_AND_PROMO = f"""
WITH {MATCHED_POINTS}
SELECT step, on_promo, count(*) AS point_count, {POINT_ERRORS}, avg(units - actual) AS bias,
    sum(abs(units - actual)) / nullif(sum(actual), 0) AS wape
FROM matched GROUP BY step, on_promo
"""

FORECAST_REVISIONS = f"""
WITH {RECORD_METRICS}, {FORECAST_POINTS},
pairs AS (
    SELECT run_date, sku_id, trend, lag(run_date) OVER w AS previous_run_date,
        lag(trend) OVER w AS previous_trend
    FROM figures WINDOW w AS (PARTITION BY sku_id ORDER BY run_date)
    QUALIFY previous_run_date IS NOT NULL
),
shared AS (
    SELECT b.run_date, sku_id, a.run_date AS previous_run_date, a.units AS earlier, b.units AS later
    FROM forecast_points a JOIN forecast_points b USING (sku_id, sale_date)
)
SELECT run_date, sku_id, previous_run_date, count(later)::INT AS shared_days,
    sum(earlier) AS previous_units, sum(later) AS current_units,
    avg(abs(later - earlier)) AS mean_abs_change, previous_trend, trend
FROM pairs LEFT JOIN shared USING (run_date, sku_id, previous_run_date) GROUP BY ALL
"""

SAFETY_BUFFER_COVERAGE = f"""
WITH {MATCHED_POINTS}, {RECORD_METRICS}
SELECT run_date, matched.category, count(*) AS point_count,
    count(*) FILTER (actual <= units + 0.000001) AS covered_plain,
    count(*) FILTER (actual <= units + overall_mae + 0.000001) AS covered_overall,
    count(*) FILTER (actual <= units + mae + 0.000001) AS covered_own,
    sum(greatest(0, actual - units - overall_mae)) AS short_units
FROM matched JOIN figures USING (run_date, sku_id) JOIN runs USING (run_date) GROUP BY ALL
"""

REVENUE_AT_LATEST_PRICE = f"""
WITH {SERIES_ROWS}, {RECORD_METRICS}
SELECT run_date, f.sku_id, total_units, forecast_revenue,
    coalesce(s.unit_price, f.unit_price) AS latest_price, sale_date AS price_date,
    round_even(total_units * latest_price * 100, 0) / 100 AS repriced_revenue
FROM figures f LEFT JOIN series s
    ON s.sku_id = f.sku_id AND sale_date < run_date AND s.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY pos DESC) = 1
"""

ALLOCATE_FORECAST_TO_STORES = f"""
WITH {CLEAN_ROWS}, {RECORD_METRICS},
stores AS (
    SELECT run_date, f.sku_id, total_units, store_id, coalesce(sum(units_sold), 0) AS recent_units
    FROM figures f LEFT JOIN clean c
        ON c.sku_id = f.sku_id AND sale_date BETWEEN run_date - 14 AND run_date - 1
    GROUP BY ALL
)
SELECT run_date, sku_id, store_id, recent_units,
    coalesce(recent_units / nullif(sum(recent_units) OVER w, 0), 1 / count(*) OVER w)
        AS store_share,
    store_share * total_units AS allocated_units
FROM stores WINDOW w AS (PARTITION BY run_date, sku_id)
"""
