WITH sales AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, transaction_time) AS sale_minute FROM transactions
),
placed AS (
    SELECT
        'revenue_by_region' AS metric_name, 'region' AS dimension_key, region AS dimension_value,
        amount, sale_minute AS window_start, 1 AS span
    FROM sales
    UNION ALL
    SELECT 'top_categories', 'category', product_category, amount, sale_minute - to_minutes(back), 5
    FROM sales, range(5) AS steps (back)
)
SELECT
    metric_name,
    dimension_key,
    dimension_value,
    sum(amount)::DECIMAL(18, 2) AS metric_value,
    count(*) AS metric_count,
    window_start,
    window_start + to_minutes(span) AS window_end,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS updated_at
FROM placed
GROUP BY ALL
