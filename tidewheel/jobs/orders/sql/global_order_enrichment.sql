SELECT
    raw_orders.log_offset, order_id, customer_id, product_id, quantity, order_timestamp,
    customer_name, segment, region, product_name, category
FROM raw_orders
JOIN profile_changes AS profile USING (customer_id)
JOIN products USING (product_id)
WHERE profile.log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id)
    AND NOT is_deleted
