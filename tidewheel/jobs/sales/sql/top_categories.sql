WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, transaction_time) - to_minutes(back) AS window_start
    FROM transactions, range(5) AS steps (back)
)
SELECT
    product_category,
    sum(amount)::DECIMAL(20, 2) AS category_revenue,
    count(*) AS sales_count,
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end
FROM placed
GROUP BY ALL
