SELECT
    raw_orders.log_offset AS order_offset,
    transactions.log_offset AS payment_offset,
    order_id,
    (raw_orders.quantity * unit_price::DECIMAL(24, 2))::DECIMAL(21, 2) AS order_amount,
    transaction_id AS payment_id,
    order_timestamp,
    transaction_time AS payment_time
FROM raw_orders
JOIN transactions USING (order_id)
WHERE abs(epoch_us(transaction_time) - epoch_us(order_timestamp)) <= 300000000
