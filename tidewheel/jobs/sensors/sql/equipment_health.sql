WITH violations AS (
    SELECT
        r.*, device_name, asset_type, min_normal_value, max_normal_value,
        (sensor_value NOT BETWEEN critical_min AND critical_max) IS TRUE AS is_critical
    FROM sensor_readings AS r
    JOIN devices USING (device_id)
    JOIN sensor_thresholds USING (sensor_type, asset_type)
    WHERE isfinite(sensor_value) AND sensor_value NOT BETWEEN min_normal_value AND max_normal_value
),
placed AS (
    SELECT
        device_id, sensor_type, asset_id, location,
        if(isfinite(sensor_value), sensor_value, NULL) AS x,
        time_bucket(INTERVAL 1 MINUTE, reading_timestamp) - to_minutes(back) AS window_start
    FROM sensor_readings, range(5) AS steps (back)
),
means AS (
    SELECT * EXCLUDE (x), avg(x) AS x FROM placed GROUP BY ALL
),
weighted AS (
    SELECT means.* EXCLUDE (asset_id), trouble.*, greatest(trouble.n, 1) AS w
    FROM means, LATERAL (
        SELECT count(*) AS n, bool_or(is_critical) AS is_critical
        FROM violations
        WHERE violations.device_id = means.device_id
            AND epoch_us(reading_timestamp) - epoch_us(window_start) BETWEEN 0 AND 300000000
    ) AS trouble
),
health AS (
    SELECT
        asset_id, asset_type, device_name, location, window_start,
        (
            100
            - 10 * count(DISTINCT device_id) FILTER (n > 0)
            - 20 * count(DISTINCT device_id) FILTER (is_critical)
        )::INT AS health_score,
        weighted_avg(if(sensor_type = 'TEMPERATURE', x, NULL), w) AS avg_temperature,
        weighted_avg(if(sensor_type = 'VIBRATION', x, NULL), w) AS avg_vibration,
        count(DISTINCT device_id)::INT AS active_sensors,
        count(DISTINCT device_id) FILTER (n > 0)::INT AS devices_with_issues
    FROM weighted
    JOIN devices USING (device_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM health
