WITH history AS (
    SELECT
        user_id, device_id, log_offset, transaction_id, transaction_time,
        count(*) OVER earlier AS prior_transactions,
        count(DISTINCT device_id) OVER earlier AS prior_devices
    FROM transactions
    WHERE user_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY transaction_time, log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *
FROM history
WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY prior_transactions) = 1
    AND prior_transactions > 0
