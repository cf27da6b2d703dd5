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
    device_id, sensor_type, device_name, asset_id, asset_type, sensor_value, unit, reading_timestamp,
    if(is_critical, 'CRITICAL', 'WARNING') AS severity
FROM violations
