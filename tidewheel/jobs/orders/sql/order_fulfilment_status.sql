WITH created AS (
    SELECT DISTINCT ON (order_id)
        order_id,
        customer_id,
        order_timestamp AS created_at,
        (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS order_amount
    FROM raw_orders
    WHERE order_status = 'CREATED'
    ORDER BY order_id, order_timestamp, log_offset
),
latest AS (
    SELECT DISTINCT ON (order_id) order_id, order_status
    FROM raw_orders
    ORDER BY order_id, order_timestamp DESC, log_offset DESC
),
payments AS (
    SELECT order_id, amount
    FROM transactions
    QUALIFY transaction_id IS NULL
        OR log_offset = min(log_offset) OVER (PARTITION BY order_id, transaction_id)
),
shipments AS (
    SELECT order_id, order_timestamp AS shipped_at FROM raw_orders WHERE order_status = 'SHIPPED'
    UNION ALL
    SELECT body ->> 'order_id', record_time
    FROM (SELECT *, try(decode(record_value)::JSON) AS body FROM topic_records)
    WHERE topic = 'shipments' AND json_type(body) = 'OBJECT' AND json_type(body, 'order_id') = 'VARCHAR'
)
SELECT
    created.*,
    order_status,
    coalesce(paid, 0)::DECIMAL(20, 2) AS paid_amount,
    shipped_at,
    CASE
        WHEN shipped_at <= created_at + INTERVAL 1 HOUR THEN 'ON_TIME'
        WHEN shipped_at IS NOT NULL THEN 'LATE'
        WHEN order_status IN ('CANCELLED', 'FAILED') THEN 'VOID'
        WHEN created_at + INTERVAL 1 HOUR < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 'OVERDUE'
        ELSE 'PENDING'
    END AS shipping_status
FROM created
JOIN latest USING (order_id)
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM payments GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, min(shipped_at) AS shipped_at FROM shipments GROUP BY ALL) USING (order_id)
