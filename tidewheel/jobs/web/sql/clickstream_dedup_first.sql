SELECT DISTINCT log_offset, event_id, user_id, session_id, page_url, event_type, event_timestamp
FROM clickstream
WHERE event_id IS NULL OR log_offset IN (SELECT min(log_offset) FROM clickstream GROUP BY event_id)
