WITH shipments AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'shipments' AND json_type(body) = 'OBJECT'
)
SELECT
    raw_orders.log_offset AS order_offset,
    shipments.log_offset AS shipment_offset,
    order_id,
    order_status,
    order_timestamp,
    if(json_type(body, 'carrier') = 'VARCHAR', body ->> 'carrier', NULL) AS carrier,
    record_time AS shipped_at
FROM raw_orders
JOIN shipments ON order_id = if(json_type(body, 'order_id') = 'VARCHAR', body ->> 'order_id', NULL)
WHERE abs(epoch_us(record_time) - epoch_us(order_timestamp)) <= 3600000000
