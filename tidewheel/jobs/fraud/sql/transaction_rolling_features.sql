SELECT
    log_offset,
    user_id,
    count(*) OVER last_hour AS count_1h,
    coalesce(sum(amount) OVER last_hour, 0)::DECIMAL(20, 2) AS sum_1h,
    avg(amount) OVER last_hour AS mean_1h,
    count(*) OVER last_day AS count_24h,
    coalesce(sum(amount) OVER last_day, 0)::DECIMAL(20, 2) AS sum_24h,
    avg(amount) OVER last_day AS mean_24h,
    count(*) OVER last_month AS count_30d,
    coalesce(sum(amount) OVER last_month, 0)::DECIMAL(20, 2) AS sum_30d,
    avg(amount) OVER last_month AS mean_30d
FROM (SELECT *, epoch_us(transaction_time) AS us FROM transactions WHERE user_id IS NOT NULL)
WINDOW
    last_hour AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
    last_day AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
    last_month AS (
        PARTITION BY user_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING
    )
