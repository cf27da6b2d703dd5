SELECT
    region,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(20, 2) AS total_revenue,
    avg(amount) AS avg_transaction_value,
    sum(quantity)::BIGINT AS total_units_sold,
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, transaction_time) AS window_start FROM transactions)
GROUP BY ALL
