WITH usable AS (
    SELECT *
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND sensor_type IS NOT NULL AND isfinite(sensor_value)
),
points AS (
    SELECT device_id, sensor_type, epoch_us(reading_timestamp) AS t, avg(sensor_value) AS x
    FROM usable
    GROUP BY ALL
),
grid AS (
    SELECT
        device_id, sensor_type,
        30000000 * unnest(generate_series(ceil(min(t) / 3e7)::BIGINT, floor(max(t) / 3e7)::BIGINT)) AS t
    FROM points
    GROUP BY device_id, sensor_type
)
SELECT
    g.device_id,
    g.sensor_type,
    make_timestamptz(g.t) AS grid_time,
    if(a.t = g.t, a.x, a.x + (b.x - a.x) * (g.t - a.t) / (b.t - a.t)) AS sensor_value,
    a.t <> g.t AS is_interpolated
FROM grid AS g
ASOF JOIN points AS a ON a.device_id = g.device_id AND a.sensor_type = g.sensor_type AND a.t <= g.t
ASOF JOIN points AS b ON b.device_id = g.device_id AND b.sensor_type = g.sensor_type AND b.t >= g.t
