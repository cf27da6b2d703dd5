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
    log_offset,
    warehouse_id,
    product_id,
    stock_change,
    sum(stock_change) OVER so_far::BIGINT AS current_stock,
    count(*) OVER so_far AS transaction_count,
    max(transaction_timestamp) OVER so_far AS last_update_time
FROM moves
WINDOW so_far AS (PARTITION BY warehouse_id, product_id ORDER BY log_offset)
