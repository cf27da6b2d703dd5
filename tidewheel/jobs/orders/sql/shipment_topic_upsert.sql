WITH judged AS (
    SELECT
        log_offset,
        try(decode(record_key)) AS order_id,
        try(decode(record_value)::JSON) AS body,
        CASE
            WHEN order_id IS NULL THEN 'REJECTED'
            WHEN record_value IS NULL THEN 'DELETED'
            WHEN json_type(body) = 'OBJECT' THEN 'CURRENT'
            ELSE 'REJECTED'
        END AS outcome,
        record_time
    FROM topic_records
    WHERE topic = 'shipments'
)
SELECT
    log_offset,
    order_id,
    outcome,
    if(outcome = 'CURRENT' AND json_type(body, 'carrier') = 'VARCHAR', body ->> 'carrier', NULL) AS carrier,
    record_time
FROM judged
QUALIFY outcome = 'REJECTED'
    OR log_offset = max(log_offset) FILTER (outcome <> 'REJECTED') OVER (PARTITION BY order_id)
