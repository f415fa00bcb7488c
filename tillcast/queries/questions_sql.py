"""DuckDB reference SQL for ``queries.questions``."""

from tillcast.queries.planning_sql import RECORD_METRICS

ROUTED_QUESTIONS = """
routed AS (
    SELECT DISTINCT question_id, asked_at, lower(question) AS lowered,
        coalesce(length(question) BETWEEN 3 AND 800, false) AS is_valid,
        [c FOR c IN ['Dairy', 'Beverages', 'Bakery', 'Grocery', 'Snacks']
            IF contains(lower(question), lower(c))][1] AS named,
        CASE WHEN NOT is_valid THEN NULL
            WHEN regexp_matches(lowered, 'stock|inventory|reorder') THEN 'restock'
            WHEN regexp_matches(lowered, 'revenue|money|sales|rupee|inr|top sku|highest')
                THEN 'revenue'
            WHEN regexp_matches(lowered, 'mae|rmse|accuracy|error|reliable') THEN 'accuracy'
            WHEN named IS NOT NULL THEN 'category'
            ELSE 'brief' END AS intent,
        if(intent = 'category', named, NULL) AS category
    FROM planner_questions
),
dated AS (
    SELECT *,
        (SELECT max(run_date) FROM (SELECT DISTINCT run_date FROM issued_forecasts)
            WHERE run_date <= asked_at::DATE) AS run_date
    FROM routed
)"""

CLASSIFY_QUESTIONS = f"""
WITH {ROUTED_QUESTIONS}
SELECT question_id, is_valid, intent, category FROM routed
"""

ANSWER_FACTS = f"""
WITH {ROUTED_QUESTIONS}, {RECORD_METRICS},
leaders AS (
    SELECT run_date, list(sku_id ORDER BY place)[1:3] AS by_revenue,
        list(sku_id ORDER BY total_units DESC, place)[1:3] AS by_units
    FROM ranked GROUP BY run_date
),
categories AS (
    SELECT run_date, category, sum(total_units) AS category_units, count(*) AS category_skus
    FROM figures GROUP BY ALL
)
SELECT question_id, run_date, intent, category,
    CASE intent WHEN 'restock' THEN by_units WHEN 'revenue' THEN by_revenue[1:1]
        WHEN 'brief' THEN by_revenue END AS sku_ids,
    CASE intent WHEN 'restock' THEN overall_mae WHEN 'revenue' THEN all_sku_revenue
        WHEN 'accuracy' THEN overall_mae
        WHEN 'category' THEN if(run_date IS NULL, NULL, coalesce(category_units, 0)) END AS figure,
    CASE intent WHEN 'accuracy' THEN overall_rmse
        WHEN 'category' THEN if(run_date IS NULL, NULL, coalesce(category_skus, 0))
    END AS second_figure
FROM dated LEFT JOIN runs USING (run_date) LEFT JOIN leaders USING (run_date)
    LEFT JOIN categories USING (run_date, category)
WHERE is_valid
"""

QUESTION_SKU_MENTIONS = f"""
WITH {ROUTED_QUESTIONS}, {RECORD_METRICS},
products AS (SELECT *, lower(trim(sku_name, ' ')) AS product FROM figures)
SELECT question_id, sku_id, run_date, total_units, forecast_revenue, mae
FROM dated JOIN products USING (run_date)
WHERE is_valid AND product != '' AND contains(lowered, product)
"""
