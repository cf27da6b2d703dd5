WITH profiles AS (
    SELECT customer_id, region
    FROM profile_changes
    WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id)
        AND NOT is_deleted
)
SELECT event_id, user_id, page_url, event_timestamp, customer_id IS NOT NULL AS has_profile, region
FROM clickstream
LEFT JOIN profiles ON user_id = customer_id
WHERE event_type = 'PAGE_VIEW'
