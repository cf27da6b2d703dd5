SELECT
    payment_method,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount,
    time_bucket(INTERVAL 1 MINUTE, transaction_time) AS window_start
FROM transactions
GROUP BY ALL
