SELECT
    product_id,
    count(DISTINCT session_id) AS view_count,
    count(DISTINCT user_id) AS unique_viewers,
    count(*) FILTER (event_type = 'ADD_TO_CART') AS add_to_cart_count,
    add_to_cart_count / count(*) AS cart_add_rate,
    time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(15 * back) AS window_start
FROM clickstream, range(4) AS steps (back)
WHERE page_type = 'PRODUCT' AND product_id IS NOT NULL
GROUP BY product_id, window_start
