WITH usable AS (
    SELECT *
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND sensor_type IS NOT NULL AND isfinite(sensor_value)
),
placed AS (
    SELECT
        device_id, sensor_type, asset_id, location,
        if(isfinite(sensor_value), sensor_value, NULL) AS x,
        time_bucket(INTERVAL 1 MINUTE, reading_timestamp) - to_minutes(back) AS window_start
    FROM sensor_readings, range(5) AS steps (back)
),
baselines AS (
    SELECT device_id, sensor_type, window_start, avg(x) AS baseline_avg, stddev_samp(x) AS baseline_stddev
    FROM placed
    GROUP BY device_id, sensor_type, asset_id, location, window_start
    HAVING min(x) < max(x)
)
SELECT
    device_id, sensor_type, asset_id, sensor_value AS current_value, baseline_avg, baseline_stddev,
    (sensor_value - baseline_avg) / baseline_stddev AS z_score,
    reading_timestamp, window_start
FROM usable
JOIN baselines USING (device_id, sensor_type)
WHERE epoch_us(reading_timestamp) - epoch_us(window_start) BETWEEN 0 AND 300000000
    AND round(abs(z_score), 9) > 3
