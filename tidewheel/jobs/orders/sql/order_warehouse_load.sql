SELECT
    order_id, order_timestamp,
    customer_id, customer_name, email, segment, country,
    product_id, product_name, category, brand,
    quantity, unit_price,
    try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS total_amount,
    try_cast(quantity * (unit_price::DECIMAL(24, 2) - cost) AS DECIMAL(10, 2)) AS profit,
    order_status
FROM raw_orders
JOIN customers USING (customer_id)
JOIN products USING (product_id)
WHERE order_id IS NOT NULL AND coalesce(quantity, 1) > 0 AND coalesce(unit_price, 1) > 0
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY order_id)
