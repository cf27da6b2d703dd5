WITH violations AS (
    SELECT
        r.*, device_name, asset_type, min_normal_value, max_normal_value,
        (sensor_value NOT BETWEEN critical_min AND critical_max) IS TRUE AS is_critical
    FROM sensor_readings AS r
    JOIN devices USING (device_id)
    JOIN sensor_thresholds USING (sensor_type, asset_type)
    WHERE isfinite(sensor_value) AND sensor_value NOT BETWEEN min_normal_value AND max_normal_value
),
counted AS (
    SELECT
        device_id, sensor_type, asset_id,
        epoch(time_bucket(INTERVAL 10 MINUTE, reading_timestamp))::BIGINT AS opened,
        count(*) AS n, avg(sensor_value) AS current_value
    FROM violations
    GROUP BY ALL
)
SELECT
    format('{}-{}-sustained-{}', device_id, sensor_type, opened) AS alert_id,
    device_id,
    NULL::VARCHAR AS device_name,
    sensor_type,
    'SUSTAINED_HIGH' AS alert_type,
    'CRITICAL' AS severity,
    current_value,
    format('{} violations in 10 minutes', n) AS expected_range,
    format('Sustained high {} readings detected. {}.', sensor_type, expected_range) AS message,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS created_at
FROM counted
WHERE n > 5
