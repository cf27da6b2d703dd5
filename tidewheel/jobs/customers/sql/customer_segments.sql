WITH measured AS (
    SELECT
        user_id AS customer_id,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS lifetime_value,
        count(*) AS frequency,
        ((1746057600000000 - epoch_us(max(transaction_time))) // 86400000000)::INT AS recency_days
    FROM transactions
    WHERE user_id IS NOT NULL AND transaction_time <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
    GROUP BY user_id
),
-- A cut point is below a value exactly if at least its position many values are.
ranked AS (
    SELECT
        *,
        count(*) OVER () AS n,
        rank() OVER (ORDER BY recency_days) - 1 AS more_recent,
        rank() OVER (ORDER BY frequency) - 1 AS less_frequent,
        rank() OVER (ORDER BY lifetime_value) - 1 AS less_valuable
    FROM measured
)
SELECT
    customer_id,
    lifetime_value,
    frequency,
    recency_days,
    (5 - 5 * more_recent // n)::INT AS recency_score,
    (1 + 5 * less_frequent // n)::INT AS frequency_score,
    (1 + 5 * less_valuable // n)::INT AS spend_score,
    concat(recency_score, frequency_score, spend_score) AS segment
FROM ranked
