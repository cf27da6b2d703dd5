WITH placed AS (
    SELECT
        device_id, sensor_type, asset_id, location,
        if(isfinite(sensor_value), sensor_value, NULL) AS x,
        time_bucket(INTERVAL 1 MINUTE, reading_timestamp) - to_minutes(back) AS window_start
    FROM sensor_readings, range(5) AS steps (back)
)
SELECT
    * EXCLUDE (x, window_start),
    count(*) AS reading_count,
    avg(x) AS avg_value,
    min(x) AS min_value,
    max(x) AS max_value,
    stddev_samp(x) AS stddev_value,
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end
FROM placed
GROUP BY ALL
