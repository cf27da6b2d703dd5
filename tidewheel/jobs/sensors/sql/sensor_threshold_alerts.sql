-- DuckDB prints numbers as the job does for zero and for magnitudes from 0.001 to under 10000000.
WITH violations AS (
    SELECT
        r.*, device_name, asset_type, min_normal_value, max_normal_value,
        (sensor_value NOT BETWEEN critical_min AND critical_max) IS TRUE AS is_critical
    FROM sensor_readings AS r
    JOIN devices USING (device_id)
    JOIN sensor_thresholds USING (sensor_type, asset_type)
    WHERE isfinite(sensor_value) AND sensor_value NOT BETWEEN min_normal_value AND max_normal_value
)
SELECT
    format('{}-{}-{}', device_id, sensor_type, floor(epoch(reading_timestamp))::BIGINT) AS alert_id,
    device_id,
    device_name,
    sensor_type,
    'THRESHOLD_VIOLATION' AS alert_type,
    'CRITICAL' AS severity,
    sensor_value AS current_value,
    min_normal_value || ' - ' || max_normal_value || ' ' || unit AS expected_range,
    format(
        '{} reading of {} {} is outside normal range for {}',
        sensor_type, sensor_value::VARCHAR, unit, asset_type
    ) AS message,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS created_at
FROM violations
WHERE is_critical
