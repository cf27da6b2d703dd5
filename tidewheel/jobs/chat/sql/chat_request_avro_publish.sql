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
),
-- An Avro string is twice its length in base 128, low digit first, and then its bytes.
encoded AS (
    SELECT
        log_offset,
        query_id,
        [
            array_to_string([
                printf('%02X', rest % 128 + if(rest > 127, 128, 0))
                FOR rest IN [2 * strlen(field) >> bits FOR bits IN [0, 7, 14, 21, 28]] IF rest > 0
            ], '') || hex(field)
            FOR field IN [query_id, query]
        ] AS fields
    FROM messages
    WHERE client = 'web' AND query_id IS NOT NULL AND query <> ''
)
SELECT
    log_offset, query_id, '0000000004' || fields[1] AS key_hex, '000000000502' || fields[2] AS value_hex
FROM encoded
