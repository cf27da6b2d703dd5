WITH matched AS (
    SELECT
        t.*,
        (
            SELECT count(*)
            FROM transactions AS other
            WHERE other.user_id = t.user_id
                AND other.merchant_id = t.merchant_id
                AND other.amount = t.amount
                AND abs(epoch_us(other.transaction_time) - epoch_us(t.transaction_time)) <= 120000000
        ) AS matches
    FROM transactions AS t
)
SELECT
    transaction_id, user_id, amount, merchant_id, transaction_time,
    sum(matches)::BIGINT AS duplicate_count
FROM matched
GROUP BY ALL
HAVING sum(matches) > 1
