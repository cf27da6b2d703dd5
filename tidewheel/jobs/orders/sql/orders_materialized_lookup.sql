SELECT order_id, customer_id, order_status AS state
FROM raw_orders
WHERE log_offset IN (SELECT max(log_offset) FROM raw_orders GROUP BY order_id)
    AND order_id IN (SELECT order_id FROM transactions)
