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
)
SELECT
    concat_ws('-', warehouse_id, product_id, 1746057600) AS alert_id,
    warehouse_id,
    n_name AS warehouse_name,
    product_id,
    product_name,
    current_stock,
    min_stock_level,
    greatest(coalesce(reorder_quantity, 0), 7 * coalesce(sold, 0) // 24) AS recommended_quantity,
    if(
        sold > 0,
        try_cast((4800 * current_stock + sign(current_stock) * sold) // (2 * sold) * 0.01 AS DECIMAL(10, 2)),
        999
    )::DECIMAL(10, 2) AS days_until_stockout,
    CASE
        WHEN sold > 0 AND 24 * current_stock < 2 * sold THEN 'URGENT'
        WHEN sold > 0 AND 24 * current_stock < 5 * sold THEN 'HIGH'
        ELSE 'NORMAL'
    END AS priority,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS created_at
FROM stock
JOIN products USING (product_id)
LEFT JOIN demand USING (warehouse_id, product_id)
JOIN nation ON warehouse_id = 'WH-' || n_nationkey
WHERE current_stock < min_stock_level
