WITH stores AS (
    SELECT
        merchant_id AS store_id,
        region,
        count(*) AS sales_count,
        sum(amount)::DECIMAL(20, 2) AS total_revenue,
        avg(amount) AS avg_sale,
        max(amount) AS max_sale,
        time_bucket(INTERVAL 5 MINUTE, transaction_time) AS window_start
    FROM transactions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (window_start),
    row_number() OVER (
        PARTITION BY window_start
        ORDER BY total_revenue DESC NULLS LAST, store_id NULLS LAST, region NULLS LAST
    ) AS revenue_rank,
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end
FROM stores
