WITH midnights AS (
    SELECT
        user_id,
        unnest(generate_series(
            date_trunc('day', min(transaction_time) AT TIME ZONE 'UTC'),
            TIMESTAMP '2025-06-01',
            INTERVAL 1 DAY
        )) AT TIME ZONE 'UTC' AS midnight
    FROM transactions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
purchases AS (
    SELECT
        user_id,
        midnight,
        ((epoch_us(midnight) - epoch_us(max(transaction_time))) // 86400000000)::INT AS idle_days
    FROM midnights JOIN transactions USING (user_id)
    WHERE transaction_time <= midnight
    GROUP BY user_id, midnight
),
visits AS (
    SELECT user_id, midnight, count(*) AS views
    FROM midnights JOIN clickstream USING (user_id)
    WHERE event_timestamp > midnight - INTERVAL 720 HOUR AND event_timestamp <= midnight
    GROUP BY user_id, midnight
)
SELECT
    user_id AS customer_id,
    midnight AS changed_at,
    idle_days > 90 AND coalesce(views, 0) < 5 AS churn_risk_flag,
    idle_days AS days_since_last_purchase,
    coalesce(views, 0) AS page_views
FROM purchases LEFT JOIN visits USING (user_id, midnight)
QUALIFY churn_risk_flag <> lag(churn_risk_flag, 1, false) OVER (PARTITION BY user_id ORDER BY midnight)
