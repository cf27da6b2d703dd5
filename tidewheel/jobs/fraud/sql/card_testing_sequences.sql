WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_time, log_offset) AS n
    FROM transactions
    WHERE user_id IS NOT NULL
)
SELECT
    a.user_id,
    a.log_offset AS first_offset,
    c.log_offset AS last_offset,
    a.transaction_time AS started_at,
    c.transaction_time AS ended_at,
    c.transaction_id,
    c.amount
FROM numbered AS a
JOIN numbered AS b ON b.user_id = a.user_id AND b.n = a.n + 1
JOIN numbered AS c ON c.user_id = a.user_id AND c.n = a.n + 2
WHERE a.amount > 0 AND a.amount < 5
    AND b.amount > 0 AND b.amount < 5
    AND c.amount > 500
    AND c.transaction_time <= a.transaction_time + INTERVAL 10 MINUTE
