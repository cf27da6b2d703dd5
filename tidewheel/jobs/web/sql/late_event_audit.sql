WITH arrivals AS (
    SELECT
        event_timestamp,
        time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
        max(event_timestamp) OVER (ORDER BY log_offset) AS newest
    FROM (SELECT DISTINCT log_offset, event_timestamp FROM clickstream)
)
SELECT
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) FILTER (newest < window_start + INTERVAL 70 SECOND) AS kept_count,
    count(*) FILTER (newest >= window_start + INTERVAL 70 SECOND) AS dropped_count,
    count(*) FILTER (newest > event_timestamp) AS out_of_order_count,
    max(epoch_us(newest) - epoch_us(event_timestamp)) // 1000 AS max_lag_ms
FROM arrivals
GROUP BY ALL
