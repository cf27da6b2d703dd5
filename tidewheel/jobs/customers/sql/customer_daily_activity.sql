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
)
SELECT
    customer_id,
    activity_date,
    coalesce(views, 0) AS page_views,
    coalesce(visits, 0) AS sessions,
    coalesce(payments, 0) AS transaction_count,
    spend::DECIMAL(20, 2) AS total_spend,
    spend::DOUBLE / priced AS avg_transaction_value,
    largest AS max_transaction,
    coalesce(categories, 0) AS categories_purchased,
    last_payment AS last_transaction_time,
    coalesce(raised, 0) AS total_tickets,
    coalesce(pressing, 0) AS high_priority_tickets,
    coalesce(unsolved, 0) AS open_tickets,
    last_ticket AS last_ticket_time
FROM daily
