"""DuckDB SQL batch queries that reproduce the final results of ``queries.streams``."""

from tillcast.queries.intake_sql import TYPED_TILL_LINES
from tillcast.queries.monitoring_sql import MATCHED_POINTS, POINT_ERRORS
from tillcast.queries.questions_sql import ROUTED_QUESTIONS
from tillcast.queries.sales_sql import CLEAN_ROWS, SALES_COLUMNS, TRAILING_FEATURES

STREAM_CLEAN_SALES = f"""
WITH {CLEAN_ROWS}
SELECT line_id, {SALES_COLUMNS}, greatest(received_at::DATE - sale_date - 1, 0)::INT AS days_late
FROM clean
"""

STREAM_TILL_DAILY_TOTALS = f"""
WITH {TYPED_TILL_LINES}
SELECT sale_date, store_id, count(*) AS line_count, sum(units_sold) AS units_sold,
    sum(revenue) AS revenue, max(promo_flag) AS promo_flag,
    count(*) FILTER (received_at::DATE - sale_date >= 2) AS late_lines
FROM usable GROUP BY sale_date, store_id
"""

STREAM_LATEST_FEATURES = f"""
WITH {CLEAN_ROWS}
SELECT sku_id, store_id, row_number() OVER w AS row_count, sale_date, units_sold,
    {TRAILING_FEATURES}
FROM clean WINDOW w AS (PARTITION BY sku_id, store_id ORDER BY sale_date)
QUALIFY lead(sale_date) OVER w IS NULL
"""

STREAM_FORECAST_ERROR = f"""
WITH {MATCHED_POINTS}
SELECT run_date, category, count(*) AS point_count, sum(units) AS forecast_units,
    sum(actual) AS actual_units, {POINT_ERRORS}
FROM matched GROUP BY run_date, category
"""

STREAM_QUESTION_ANSWERS = f"""
WITH {ROUTED_QUESTIONS},
stocked AS (SELECT DISTINCT run_date, category, true AS has_skus FROM issued_forecasts)
SELECT asked_at::DATE AS asked_date, hour(asked_at)::INT AS asked_hour,
    coalesce(dated.intent, 'invalid') AS intent, count(*) AS questions,
    count(run_date) FILTER (is_valid) AS answered,
    count(run_date) FILTER (dated.intent = 'category' AND has_skus IS NULL) AS empty_category
FROM dated LEFT JOIN stocked USING (run_date, category) GROUP BY ALL
"""
