WITH moments AS (
    SELECT DISTINCT session_id, user_id, event_timestamp AS idle_since FROM clickstream
),
pauses AS (
    SELECT *, idle_since + INTERVAL 11 MINUTE AS alert_timestamp
    FROM moments
    QUALIFY coalesce(
        lead(idle_since) OVER (PARTITION BY session_id, user_id ORDER BY idle_since) > alert_timestamp,
        true
    )
)
SELECT
    pauses.session_id || '-' || epoch_us(alert_timestamp) // 1000000 AS alert_id,
    pauses.user_id,
    pauses.session_id,
    count(DISTINCT product_id) FILTER (event_type = 'ADD_TO_CART')::INT AS products_in_cart,
    idle_since,
    alert_timestamp
FROM pauses
JOIN clickstream
    ON clickstream.session_id IS NOT DISTINCT FROM pauses.session_id
    AND clickstream.user_id IS NOT DISTINCT FROM pauses.user_id
    AND event_timestamp <= idle_since
WHERE alert_timestamp <= TIMESTAMPTZ '2025-05-01 00:10:00+00'
GROUP BY pauses.session_id, pauses.user_id, idle_since, alert_timestamp
HAVING count(*) FILTER (event_type = 'ADD_TO_CART') > 0 AND count(*) FILTER (event_type = 'PURCHASE') = 0
