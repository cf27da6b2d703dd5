SELECT
    warehouse_id,
    product_id,
    time_bucket(INTERVAL 1 HOUR, transaction_timestamp) - to_hours(back) AS window_start,
    sum(coalesce(quantity, 0))::BIGINT AS units_sold,
    count(*) AS sale_count,
    units_sold / 24 AS avg_daily_demand
FROM inventory_transactions, range(24) AS steps (back)
WHERE transaction_type = 'SALE' AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2, 3
