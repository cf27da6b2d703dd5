WITH placed AS (
    SELECT
        service_name, endpoint, response_time_ms AS ms, status_code,
        time_bucket(INTERVAL 5 MINUTE, metric_timestamp) - to_minutes(5 * back) AS window_start
    FROM app_metrics, range(6) AS steps (back)
)
SELECT
    service_name,
    endpoint,
    count(*) AS request_count,
    avg(ms) AS avg_response_time,
    stddev_samp(ms) AS stddev_response_time,
    quantile_cont(ms, 0.95) AS p95_response_time,
    quantile_cont(ms, 0.99) AS p99_response_time,
    count(*) FILTER (status_code >= 500) AS error_count,
    error_count / request_count AS error_rate,
    window_start,
    window_start + INTERVAL 30 MINUTE AS window_end
FROM placed
GROUP BY service_name, endpoint, window_start
