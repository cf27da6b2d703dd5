WITH message_records AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'chat-messages' AND json_type(body) = 'OBJECT'
),
messages AS (
    SELECT
        log_offset,
        record_time,
        'query-' || key_text AS query_id,
        body ->> 'client' AS client,
        regexp_replace(body ->> 'message', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS query
    FROM message_records
    WHERE json_type(body, 'message') = 'VARCHAR'
)
SELECT
    log_offset,
    query_id,
    query,
    strftime(record_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') AS request_time,
    'ChatBot' AS bot_name,
    to_json({query_id: query_id, timestamp: request_time, query: query, bot_name: bot_name})::VARCHAR
        AS request_json
FROM messages
WHERE client = 'cli' AND query_id IS NOT NULL AND lower(query) NOT IN ('', 'quit', 'exit')
