WITH readable AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'support-tickets' AND json_type(body) = 'OBJECT'
),
tickets AS (
    SELECT
        log_offset,
        if(json_type(body, 'ticket_id') = 'VARCHAR', body ->> 'ticket_id', NULL) AS ticket_id,
        if(json_type(body, 'customer_id') = 'VARCHAR', body ->> 'customer_id', NULL) AS customer_id,
        if(json_type(body, 'category') = 'VARCHAR', body ->> 'category', NULL) AS category,
        if(json_type(body, 'priority') = 'VARCHAR', body ->> 'priority', NULL) AS priority,
        if(json_type(body, 'status') = 'VARCHAR', body ->> 'status', NULL) AS status,
        if(
            regexp_full_match(body ->> 'created_timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}'),
            try_strptime(body ->> 'created_timestamp', '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC',
            NULL
        ) AS created_timestamp
    FROM readable
)
SELECT
    log_offset,
    record_time,
    if(tickets.log_offset IS NULL, 'REJECTED', 'DECODED') AS outcome,
    tickets.* EXCLUDE (log_offset)
FROM topic_records
LEFT JOIN tickets USING (log_offset)
WHERE topic = 'support-tickets'
