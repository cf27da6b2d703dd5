WITH gaps AS (
    SELECT
        *,
        quantity * unit_price::DECIMAL(24, 2) AS worth,
        order_timestamp > lag(order_timestamp) OVER in_order + INTERVAL 1 HOUR AS splits
    FROM raw_orders
    WHERE order_status = 'CREATED'
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_timestamp, log_offset)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (splits)
            OVER (PARTITION BY customer_id ORDER BY order_timestamp, log_offset) AS visit
    FROM gaps
)
SELECT
    log_offset,
    order_id,
    customer_id,
    sum(coalesce(worth, 0))
        OVER (PARTITION BY customer_id, visit ORDER BY order_timestamp, log_offset) AS session_total,
    if(session_total >= 2000, 'above', 'below') AS branch,
    if(session_total >= 2000, 'FAIL', 'PASS') AS validation_result
FROM numbered
WHERE customer_id IS NOT NULL
