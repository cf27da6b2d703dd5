WITH ticket_records AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)::JSON) AS body
    FROM topic_records
    WHERE topic = 'support-tickets' AND json_type(body) = 'OBJECT'
),
tickets AS (
    SELECT
        if(json_type(body, 'customer_id') = 'VARCHAR', body ->> 'customer_id', NULL) AS customer_id,
        body ->> 'priority' AS priority,
        body ->> 'status' AS status,
        if(
            regexp_full_match(body ->> 'created_timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}'),
            try_strptime(body ->> 'created_timestamp', '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC',
            NULL
        ) AS created
    FROM ticket_records
),
web AS (
    SELECT
        user_id AS customer_id, (event_timestamp AT TIME ZONE 'UTC')::DATE AS activity_date,
        count(*) AS views, count(DISTINCT session_id) AS visits
    FROM clickstream
    WHERE user_id IS NOT NULL AND event_timestamp > TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY ALL
),
paid AS (
    SELECT
        user_id AS customer_id, (transaction_time AT TIME ZONE 'UTC')::DATE AS activity_date,
        count(*) AS payments, count(amount) AS priced, sum(amount) AS spend, max(amount) AS largest,
        count(DISTINCT product_category) AS categories, max(transaction_time) AS last_payment
    FROM transactions
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
helped AS (
    SELECT
        customer_id, (created AT TIME ZONE 'UTC')::DATE AS activity_date,
        count(*) AS raised, count(*) FILTER (priority = 'HIGH') AS pressing,
        count(*) FILTER (status = 'OPEN') AS unsolved, max(created) AS last_ticket
    FROM tickets
    WHERE customer_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
),
daily AS (
    FROM web
    FULL JOIN paid USING (customer_id, activity_date)
    FULL JOIN helped USING (customer_id, activity_date)
),
latest AS (
    SELECT
        customer_id, last_payment, last_ticket,
        coalesce(COLUMNS('views|visits|payments|priced|spend|categories|raised|pressing|unsolved'), 0)
    FROM daily
    QUALIFY activity_date = max(activity_date) OVER (PARTITION BY customer_id)
)
SELECT
    customer_id,
    views AS total_page_views,
    visits AS total_sessions,
    (views > 0)::INT AS active_days,
    payments AS transaction_count,
    try_cast(spend AS DECIMAL(18, 2)) AS total_lifetime_value,
    (((200 * spend)::BIGINT + sign(spend) * priced) // greatest(2 * priced, 1) * 0.01)::DECIMAL(10, 2)
        AS avg_order_value,
    categories::INT AS categories_purchased,
    coalesce(floor((1746057600 - epoch(last_payment)) / 86400), 9999)::INT AS days_since_last_purchase,
    raised AS total_support_tickets,
    pressing AS high_priority_tickets,
    unsolved AS open_tickets,
    coalesce(floor((1746057600 - epoch(last_ticket)) / 86400), 9999)::INT AS days_since_last_ticket,
    least(100, 0.1 * views + 2 * visits)::DECIMAL(5, 2) AS engagement_score,
    try_cast(round(0.004 * spend + 0.6 * active_days + 30 - 3 * unsolved, 2) AS DECIMAL(5, 2))
        AS customer_health_score,
    payments > 0 AND days_since_last_purchase > 90 AND views < 5 AS churn_risk_flag,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated
FROM latest
