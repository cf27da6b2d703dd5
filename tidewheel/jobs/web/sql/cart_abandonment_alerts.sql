SELECT
    session_id || '-1746057600' AS alert_id,
    user_id,
    session_id,
    count(DISTINCT product_id) FILTER (event_type = 'ADD_TO_CART')::INT AS products_in_cart,
    ((1746057600000000 - epoch_us(max(event_timestamp))) // 60000000)::INT AS minutes_abandoned,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS alert_timestamp
FROM clickstream
GROUP BY session_id, user_id
HAVING count(*) FILTER (event_type = 'ADD_TO_CART') > 0
    AND count(*) FILTER (event_type = 'PURCHASE') = 0
    AND minutes_abandoned BETWEEN 11 AND 60
