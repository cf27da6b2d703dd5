WITH moves AS (
    SELECT
        *,
        coalesce(quantity, 0)::BIGINT AS units,
        units * CASE transaction_type
            WHEN 'RESTOCK' THEN 1 WHEN 'RETURN' THEN 1
            WHEN 'SALE' THEN -1 WHEN 'ADJUSTMENT' THEN -1
            ELSE 0
        END AS stock_change
    FROM inventory_transactions
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
),
stock AS (
    SELECT warehouse_id, product_id, sum(stock_change)::BIGINT AS current_stock FROM moves GROUP BY ALL
),
demand AS (
    SELECT
        warehouse_id, product_id,
        time_bucket(INTERVAL 1 HOUR, transaction_timestamp) - to_hours(back) AS window_start,
        sum(units)::BIGINT AS sold
    FROM moves, range(24) AS steps (back)
    WHERE transaction_type = 'SALE'
    GROUP BY ALL
),
latest_demand AS (
    SELECT warehouse_id, product_id, arg_max(sold, window_start) AS sold
    FROM demand
    WHERE window_start <= TIMESTAMPTZ '2025-04-30 00:00:00+00'
    GROUP BY ALL
)
SELECT
    warehouse_id,
    product_id,
    current_stock,
    try_cast(coalesce((200 * sold + sign(sold) * 24) // 48, 0) * 0.01 AS DECIMAL(10, 2))
        AS avg_daily_demand,
    if(
        sold > 0,
        try_cast((4800 * current_stock + sign(current_stock) * sold) // (2 * sold) * 0.01 AS DECIMAL(10, 2)),
        999
    )::DECIMAL(10, 2) AS days_of_supply,
    CASE
        WHEN current_stock = 0 THEN 'OUT_OF_STOCK'
        WHEN current_stock < min_stock_level THEN 'LOW_STOCK'
        WHEN current_stock > 3 * min_stock_level::BIGINT THEN 'OVERSTOCK'
        ELSE 'NORMAL'
    END AS stock_status,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated
FROM stock
JOIN products USING (product_id)
LEFT JOIN latest_demand USING (warehouse_id, product_id)
