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
)
SELECT
    service_name,
    endpoint,
    window_start,
    baseline_start,
    n AS request_count,
    base_n AS baseline_count,
    failed / n AS error_rate,
    base_failed / base_n AS baseline_error_rate,
    (ms / timed - base_ms / base_timed) / spread AS z_score,
    coalesce(round(abs(z_score), 9) > 3, false) AS is_latency_anomaly,
    20 * failed > n AND failed * base_n > 2 * base_failed * n AS is_error_rate_anomaly,
    10 * n < 3 * base_n AS is_traffic_drop_anomaly
FROM per_minute
JOIN per_baseline USING (service_name, endpoint)
WHERE epoch(window_start) - epoch(baseline_start) BETWEEN 0 AND 1800
