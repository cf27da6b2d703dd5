SELECT
    o.log_offset, o.order_id, o.order_timestamp,
    o.customer_id, customer_name, email, segment, country,
    o.product_id, product_name, category, brand,
    quantity, unit_price,
    try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS total_amount,
    try_cast(quantity * (unit_price::DECIMAL(24, 2) - cost) AS DECIMAL(10, 2)) AS profit,
    order_status,
    CASE
        WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
        WHEN unit_price <= 0 THEN 'INVALID_PRICE'
        WHEN customers.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
        WHEN products.product_id IS NULL THEN 'UNKNOWN_PRODUCT'
    END AS issue_type
FROM raw_orders AS o
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
