WITH exits AS (
    SELECT DISTINCT ON (session_id) *, min(event_timestamp) OVER (PARTITION BY session_id) AS began
    FROM clickstream
    WHERE session_id IS NOT NULL
    ORDER BY session_id, event_timestamp DESC, log_offset DESC
)
SELECT
    page_url AS exit_page,
    page_type,
    count(*) AS exit_count,
    avg((epoch_us(event_timestamp) - epoch_us(began)) // 1000000) AS avg_session_duration_seconds,
    time_bucket(INTERVAL 30 MINUTE, event_timestamp) AS window_start
FROM exits
GROUP BY ALL
