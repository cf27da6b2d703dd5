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
    last(order_id ORDER BY order_timestamp, log_offset) AS order_id,
    'FRAUD_CHECK' AS validation_type,
    if(sum(worth) >= 2000, 'FAIL', 'PASS') AS validation_result,
    customer_id,
    min(order_timestamp) AS session_start,
    sum(worth) AS total_value
FROM numbered
GROUP BY customer_id, visit
