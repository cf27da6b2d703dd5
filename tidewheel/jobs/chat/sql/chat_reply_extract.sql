WITH replies AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'chat-replies-json' AND json_type(body) = 'OBJECT'
)
SELECT
    log_offset,
    coalesce(if(json_type(body, 'query_id') = 'VARCHAR', body ->> 'query_id', NULL), key_text) AS query_id,
    coalesce(
        if(json_type(body, 'response') = 'VARCHAR', body ->> 'response', NULL),
        if(json_type(body, 'result') = 'VARCHAR', body ->> 'result', NULL),
        'No response content'
    ) AS response,
    record_time
FROM replies
WHERE query_id <> ''
