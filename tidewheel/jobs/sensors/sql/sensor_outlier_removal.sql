WITH usable AS (
    SELECT *
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND sensor_type IS NOT NULL AND isfinite(sensor_value)
),
quartiles AS (
    SELECT
        device_id, sensor_type,
        quantile_cont(sensor_value, 0.25) AS q1, quantile_cont(sensor_value, 0.75) AS q3
    FROM usable
    GROUP BY ALL
)
SELECT usable.*
FROM usable
JOIN quartiles USING (device_id, sensor_type)
WHERE greatest(q1 - sensor_value, sensor_value - q3) <= 1.5 * (q3 - q1) + 1e-9
