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
)
SELECT
    warehouse_id,
    product_id,
    sum(stock_change)::BIGINT AS current_stock,
    count(*) AS transaction_count,
    max(transaction_timestamp) AS last_update_time
FROM moves
GROUP BY ALL
