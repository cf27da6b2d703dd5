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
    device_id,
    sensor_type,
    asset_id,
    time_bucket(INTERVAL 10 MINUTE, reading_timestamp) AS window_start,
    count(*) AS violations,
    avg(sensor_value) AS avg_value,
    min(reading_timestamp) AS first_violation,
    max(reading_timestamp) AS last_violation
FROM violations
GROUP BY ALL
HAVING count(*) > 5
