WITH gaps AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE AS splits
    FROM clickstream
    WHERE event_type = 'PLAY' AND user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (splits) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS sitting
    FROM gaps
)
SELECT
    user_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
    max(event_timestamp) AS last_play,
    count(*) AS play_count,
    format('{}@{}->{}', user_id, epoch_ms(session_start), epoch_ms(last_play)) AS session_key
FROM numbered
GROUP BY user_id, sitting
