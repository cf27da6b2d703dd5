SELECT
    product_id,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price::DECIMAL(24, 2)) AS total_value,
    total_value::DOUBLE / units AS weighted_price,
    last(order_id ORDER BY order_timestamp, log_offset) AS last_order_id
FROM raw_orders
WHERE order_status = 'CREATED' AND product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY product_id
