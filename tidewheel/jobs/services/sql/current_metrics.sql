SELECT
    service_name,
    endpoint,
    time_bucket(INTERVAL 1 MINUTE, metric_timestamp) AS window_start,
    count(*) AS request_count,
    avg(response_time_ms) AS avg_response_time,
    count(*) FILTER (status_code >= 500) AS error_count,
    error_count / request_count AS error_rate
FROM app_metrics
WHERE service_name IS NOT NULL AND endpoint IS NOT NULL
GROUP BY 1, 2, 3
