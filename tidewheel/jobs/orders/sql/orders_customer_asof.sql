SELECT DISTINCT ON (o.log_offset)
    o.log_offset, o.order_id, o.customer_id, o.order_timestamp,
    if(is_deleted, NULL, customer_name) AS customer_name,
    if(is_deleted, NULL, segment) AS segment,
    if(is_deleted, NULL, changed_at) AS version_time
FROM raw_orders AS o
LEFT JOIN profile_changes AS v ON v.customer_id = o.customer_id AND v.changed_at <= o.order_timestamp
ORDER BY o.log_offset, v.changed_at DESC, v.log_offset DESC
