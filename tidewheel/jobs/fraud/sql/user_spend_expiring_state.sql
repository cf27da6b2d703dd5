WITH gaps AS (
    SELECT
        *,
        epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER in_order) AS idle_us
    FROM transactions
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY transaction_time, log_offset)
),
lives AS (
    SELECT
        *,
        count(*) FILTER (idle_us > 2592000000000)
            OVER (PARTITION BY user_id ORDER BY transaction_time, log_offset) AS life
    FROM gaps
)
SELECT
    log_offset,
    user_id,
    count(*) OVER so_far AS state_count,
    sum(coalesce(amount, 0)) OVER so_far::DECIMAL(20, 2) AS state_total,
    min(transaction_time) OVER so_far AS state_since
FROM lives
WINDOW so_far AS (PARTITION BY user_id, life ORDER BY transaction_time, log_offset)
