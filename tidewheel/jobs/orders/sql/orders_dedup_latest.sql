SELECT DISTINCT ON (order_id)
    order_id, customer_id, product_id, quantity, unit_price, order_status, order_timestamp, log_offset
FROM raw_orders
ORDER BY order_id, order_timestamp DESC, log_offset DESC
