SELECT
    log_offset, if(amount > 1000, 'high', 'low') AS branch,
    transaction_id, user_id, amount, transaction_time
FROM transactions
WHERE amount IS NOT NULL
