WITH readable AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'support-tickets' AND json_type(body) = 'OBJECT'
),
versioned AS (
    SELECT *, if(try_cast((body -> 'schema_version')::VARCHAR AS DOUBLE) = 2, 2, 1) AS schema_version
    FROM readable
)
SELECT
    log_offset,
    schema_version,
    if(json_type(body, 'ticket_id') = 'VARCHAR', body ->> 'ticket_id', NULL) AS ticket_id,
    try_cast((body -> 'wait_seconds')::VARCHAR AS DOUBLE) AS wait_seconds,
    CASE schema_version
        WHEN 1 THEN 'UNKNOWN'
        ELSE if(json_type(body, 'channel') = 'VARCHAR', body ->> 'channel', NULL)
    END AS channel,
    CASE schema_version
        WHEN 2 THEN if(json_type(body, 'description') = 'VARCHAR', body ->> 'description', NULL)
    END AS description
FROM versioned
