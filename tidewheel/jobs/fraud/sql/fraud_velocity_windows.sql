SELECT
    user_id,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount,
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, transaction_time) AS window_start FROM transactions)
GROUP BY user_id, window_start
HAVING txn_count > 10
