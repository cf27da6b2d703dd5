WITH per_minute AS (
    SELECT
        service_name, endpoint, time_bucket(INTERVAL 1 MINUTE, metric_timestamp) AS window_start,
        count(*) AS n, count(*) FILTER (status_code >= 500) AS failed,
        count(response_time_ms) AS timed, sum(response_time_ms) AS ms
    FROM app_metrics
    GROUP BY ALL
),
per_baseline AS (
    SELECT
        service_name, endpoint,
        time_bucket(INTERVAL 5 MINUTE, metric_timestamp) - to_minutes(5 * back) AS baseline_start,
        count(*) AS base_n, count(*) FILTER (status_code >= 500) AS base_failed,
        count(response_time_ms) AS base_timed, sum(response_time_ms) AS base_ms,
        nullif(stddev_samp(response_time_ms), 0) AS spread
    FROM app_metrics, range(6) AS steps (back)
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        round(abs(ms / timed - base_ms / base_timed) / spread, 9) AS z,
        CASE
            WHEN z > 3 THEN 'LATENCY_SPIKE'
            WHEN 20 * failed > n AND failed * base_n > 2 * base_failed * n THEN 'ERROR_RATE_SPIKE'
            WHEN 10 * n < 3 * base_n THEN 'TRAFFIC_DROP'
        END AS anomaly_type,
        -- Numerator and denominator of the two reported values, which are rounded in integers.
        CASE anomaly_type
            WHEN 'LATENCY_SPIKE' THEN [ms, timed, base_ms, base_timed]
            WHEN 'ERROR_RATE_SPIKE' THEN [100 * failed, n, 100 * base_failed, base_n]
            ELSE [0, 1, 0, 1]
        END AS f
    FROM per_minute
    JOIN per_baseline USING (service_name, endpoint)
    WHERE epoch(window_start) - epoch(baseline_start) BETWEEN 0 AND 1800
)
SELECT
    concat_ws('-', service_name, endpoint, epoch(window_start)::BIGINT) AS alert_id,
    service_name,
    endpoint,
    anomaly_type,
    CASE
        WHEN z > 5 OR 5 * failed > n THEN 'CRITICAL'
        WHEN z > 3 OR 10 * failed > n THEN 'HIGH'
        ELSE 'MEDIUM'
    END AS severity,
    try_cast(((200 * f[1] + sign(f[1]) * f[2]) // (2 * f[2]))::BIGINT * 0.01 AS DECIMAL(10, 2))
        AS current_value,
    try_cast(((200 * f[3] + sign(f[3]) * f[4]) // (2 * f[4]))::BIGINT * 0.01 AS DECIMAL(10, 2))
        AS baseline_value,
    try_cast(try_cast(z AS DECIMAL(30, 9)) AS DECIMAL(10, 2)) AS deviation_score,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS detected_at,
    window_start
FROM judged
WHERE anomaly_type IS NOT NULL
