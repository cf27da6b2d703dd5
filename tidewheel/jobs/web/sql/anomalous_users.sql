SELECT
    user_id AS username,
    time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS click_count
FROM clickstream
WHERE event_type = 'CLICK' AND user_id IS NOT NULL
GROUP BY ALL
HAVING click_count >= 3
