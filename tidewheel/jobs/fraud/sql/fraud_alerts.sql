WITH velocity AS (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, transaction_time) AS opened, count(*) AS n
    FROM transactions
    GROUP BY ALL
),
judged AS (
    SELECT
        t.transaction_id,
        t.user_id,
        t.amount,
        v.n,
        c.risk_score,
        t.transaction_id IS NOT NULL AND EXISTS (
            FROM transactions AS other
            WHERE other.log_offset <> t.log_offset
                AND other.user_id = t.user_id
                AND other.merchant_id = t.merchant_id
                AND other.amount = t.amount
                AND abs(epoch_us(other.transaction_time) - epoch_us(t.transaction_time)) <= 120000000
        ) AS repeated
    FROM transactions AS t
    LEFT JOIN velocity AS v
        ON v.user_id = t.user_id
        AND epoch_us(t.transaction_time) - epoch_us(v.opened) BETWEEN 0 AND 300000000
    LEFT JOIN customers AS c ON c.customer_id = t.user_id
)
SELECT
    transaction_id,
    user_id,
    amount,
    CASE
        WHEN n > 10 THEN 'HIGH_VELOCITY'
        WHEN amount > 10000 THEN 'HIGH_AMOUNT'
        WHEN repeated THEN 'DUPLICATE_TRANSACTION'
        WHEN risk_score > 80 THEN 'HIGH_RISK_USER'
    END AS fraud_reason,
    CASE
        WHEN n > 20 OR amount > 50000 THEN 'CRITICAL'
        WHEN fraud_reason IN ('HIGH_VELOCITY', 'HIGH_AMOUNT') THEN 'HIGH'
        ELSE 'MEDIUM'
    END AS risk_level,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS detected_at
FROM judged
WHERE fraud_reason IS NOT NULL
