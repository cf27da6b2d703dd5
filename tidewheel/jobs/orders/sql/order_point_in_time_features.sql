SELECT o.log_offset, o.order_id, o.customer_id, web.*, paid.*, (
    SELECT if(is_deleted, NULL, segment)
    FROM profile_changes AS v
    WHERE v.customer_id = o.customer_id AND changed_at <= o.order_timestamp
    ORDER BY changed_at DESC, v.log_offset DESC
    LIMIT 1
) AS segment
FROM
    raw_orders AS o,
    LATERAL (
        SELECT count(*) AS web_events_1h, count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_adds_1h
        FROM clickstream
        WHERE user_id = o.customer_id
            AND epoch_us(o.order_timestamp) - epoch_us(event_timestamp) BETWEEN 1 AND 3600000000
    ) AS web,
    LATERAL (
        SELECT count(*) AS payments_30d, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS spend_30d
        FROM transactions
        WHERE user_id = o.customer_id
            AND epoch_us(o.order_timestamp) - epoch_us(transaction_time) BETWEEN 1 AND 2592000000000
    ) AS paid
WHERE o.order_status = 'CREATED' AND o.customer_id IS NOT NULL
