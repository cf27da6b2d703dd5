WITH versions AS (
    SELECT *
    FROM profile_changes
    WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id, changed_at)
),
located AS (
    SELECT event_timestamp, if(is_deleted, NULL, region) AS region
    FROM clickstream
    ASOF JOIN versions ON user_id = customer_id AND event_timestamp >= changed_at
    WHERE event_type = 'PAGE_VIEW'
),
placed AS (
    SELECT region, time_bucket(INTERVAL 1 MINUTE, event_timestamp) - to_minutes(back) AS window_start
    FROM located, range(5) AS steps (back)
    WHERE region IS NOT NULL
)
SELECT region, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS view_count
FROM placed
GROUP BY ALL
