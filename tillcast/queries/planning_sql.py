"""DuckDB reference SQL for ``queries.planning``."""

from tillcast.queries.sales_sql import CLEAN_ROWS

RECORD_METRICS = """
figures AS (
    SELECT *, [p.units::DECIMAL(18, 2) FOR p IN points] AS exact_units,
        list_sum(exact_units[1:7]) AS week_1, list_sum(exact_units[8:14]) AS week_2,
        round_even(list_sum([p.units FOR p IN points]) * 100, 0) / 100 AS total_units,
        round_even(total_units * unit_price * 100, 0) / 100 AS forecast_revenue,
        list_avg([abs(e) FOR e IN holdout_errors]) AS holdout_mae,
        round_even(holdout_mae * 100, 0) / 100 AS mae,
        round_even(sqrt(list_avg([e * e FOR e IN holdout_errors])) * 100, 0) / 100 AS rmse,
        CASE WHEN week_2 - week_1 > 0.08 * greatest(week_1, 0.000007) THEN 'rising'
            WHEN week_2 - week_1 < -0.08 * greatest(week_1, 0.000007) THEN 'softening'
            ELSE 'stable' END AS trend
    FROM issued_forecasts
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_date ORDER BY forecast_revenue DESC, sku_id) AS place
    FROM figures
),
runs AS (
    SELECT run_date, count(*) AS skus,
        sum(total_units::DECIMAL(28, 2))::DOUBLE AS all_sku_units,
        sum(forecast_revenue::DECIMAL(28, 2))::DOUBLE AS all_sku_revenue,
        round_even(sum(round(mae * 100)) / count(*), 0) / 100 AS overall_mae,
        round_even(sum(round(rmse * 100)) / count(*), 0) / 100 AS overall_rmse
    FROM figures GROUP BY run_date
)"""

FORECAST_POINTS = """
forecast_points AS (
    SELECT run_date, sku_id, category, generate_subscripts(points, 1)::INT AS step,
        unnest(points, recursive := true)
    FROM issued_forecasts
)"""

PLANNING_BOARD = f"""
WITH {RECORD_METRICS}
SELECT run_date, sku_id, place,
    row_number() OVER (PARTITION BY run_date, category ORDER BY place) AS category_place,
    sku_name, category, total_units, forecast_revenue, mae, trend
FROM ranked
"""

RESTOCK_PRIORITIES = f"""
WITH {RECORD_METRICS}
SELECT run_date, (row_number() OVER w)::INT AS place, sku_id, sku_name, total_units, trend,
    overall_mae
FROM figures JOIN runs USING (run_date)
WINDOW w AS (PARTITION BY run_date ORDER BY total_units DESC, forecast_revenue DESC, sku_id)
QUALIFY place <= 3
"""

REVENUE_LEADER = f"""
WITH {RECORD_METRICS}
SELECT run_date, sku_id, sku_name, forecast_revenue, trend, all_sku_revenue,
    forecast_revenue / nullif(all_sku_revenue, 0) AS revenue_share
FROM ranked JOIN runs USING (run_date) WHERE place = 1
"""

PLANNING_BRIEF = f"""
WITH {RECORD_METRICS}
SELECT run_date, place::INT AS place, sku_id, total_units, forecast_revenue,
    printf('• %s: %d units · ₹%,d · %s', coalesce(sku_name, sku_id),
        round_even(total_units, 0)::BIGINT, round_even(forecast_revenue, 0)::BIGINT, trend
    ) AS brief_line
FROM ranked WHERE place <= 3
"""

WEEK_OVER_WEEK = f"""
WITH {RECORD_METRICS}
SELECT run_date, sku_id, week_1::DOUBLE / 7 AS week_1_mean, week_2::DOUBLE / 7 AS week_2_mean,
    100 * (week_2_mean - week_1_mean) / greatest(week_1_mean, 1) AS pct,
    CASE WHEN week_2 - week_1 > 0.05 * greatest(week_1, 7) THEN 'up'
        WHEN week_2 - week_1 < -0.05 * greatest(week_1, 7) THEN 'down'
        ELSE 'flat' END AS direction
FROM figures
"""

PORTFOLIO_KPIS = f"""
WITH {RECORD_METRICS}
SELECT run_date, skus, all_sku_units, all_sku_revenue,
    printf('%,d', round_even(all_sku_units, 0)::BIGINT) AS units_text,
    printf('₹%,d', round_even(all_sku_revenue, 0)::BIGINT) AS revenue_text,
    overall_mae, overall_rmse, coalesce(sku_name, sku_id) AS top_sku
FROM runs JOIN ranked USING (run_date) WHERE place = 1
"""

CATEGORY_OUTLOOK = f"""
WITH {RECORD_METRICS}
SELECT run_date, category, count(*) AS skus, sum(total_units) AS category_units,
    sum(forecast_revenue) AS category_revenue,
    count(*) FILTER (trend = 'rising') AS rising_skus,
    count(*) FILTER (trend = 'softening') AS softening_skus,
    first(sku_id ORDER BY place) AS top_sku_id, first(sku_name ORDER BY place) AS top_sku_name
FROM ranked GROUP BY run_date, category
"""

FORECAST_CONTEXT = f"""
WITH {RECORD_METRICS}
SELECT run_date, unnest(range(1, 6)) AS line_no, NULL::VARCHAR AS sku_id,
    unnest(['Overall MAE: ' || overall_mae, 'Overall RMSE: ' || overall_rmse,
        'Horizon: 14 days', '', 'SKU forecasts:']) AS line_text
FROM runs
UNION ALL
SELECT run_date, place + 5, sku_id,
    concat('- ', coalesce(sku_name, sku_id), ' (', sku_id, ', ', coalesce(category, 'General'),
        '): next-14d units=', total_units, ', revenue=₹', forecast_revenue, ', MAE=', mae,
        ', insight=', trend)
FROM ranked
"""

DEMAND_TIMELINE = f"""
WITH {CLEAN_ROWS}, {FORECAST_POINTS},
latest AS (
    SELECT * FROM forecast_points WHERE run_date = (SELECT max(run_date) FROM issued_forecasts)
),
history AS (
    SELECT c.sku_id, c.sale_date, units_sold, row_number()
        OVER (PARTITION BY c.sku_id ORDER BY c.sale_date DESC, store_id DESC NULLS LAST) AS back
    FROM clean c JOIN latest f ON f.sku_id = c.sku_id AND f.step = 1 AND c.sale_date < f.sale_date
    QUALIFY back <= 60
),
chart AS (
    SELECT sku_id, -back AS step, sale_date, units_sold AS actual,
        if(back = 1, units_sold, NULL) AS forecast
    FROM history
    UNION ALL
    SELECT sku_id, step, sale_date, NULL, units FROM latest
)
SELECT sku_id, (row_number() OVER (PARTITION BY sku_id ORDER BY step))::INT AS pos,
    sale_date, actual, forecast
FROM chart
"""

SKU_DETAIL_LOOKUPS = f"""
WITH {RECORD_METRICS},
requests AS (
    SELECT DISTINCT lookup_id, sku_id,
        (SELECT max(run_date) FROM runs WHERE run_date <= requested_at::DATE) AS run_date
    FROM sku_lookups
)
SELECT lookup_id, run_date, record_id IS NOT NULL AS found, sku_name, category, points,
    total_units, forecast_revenue, mae
FROM requests LEFT JOIN figures USING (run_date, sku_id)
"""

UPSERT_LATEST_FORECASTS = f"""
WITH {FORECAST_POINTS}
SELECT sku_id, sale_date, max(run_date) AS run_date, arg_max(step, run_date) AS step,
    arg_max(units, run_date) AS units, min(run_date) AS first_run_date,
    arg_min(units, run_date) AS first_units, count(*)::INT AS versions
FROM forecast_points GROUP BY sku_id, sale_date
"""
