WITH gaps AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE AS splits
    FROM clickstream
    WINDOW in_order AS (PARTITION BY session_id, user_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (splits) OVER in_order AS visit
    FROM gaps
    WINDOW in_order AS (PARTITION BY session_id, user_id ORDER BY event_timestamp)
),
visits AS (
    SELECT
        session_id,
        user_id,
        min(event_timestamp) AS session_start,
        max(event_timestamp) AS session_end,
        count(*) AS total_events,
        count(DISTINCT page_url) AS unique_pages_viewed,
        list_contains(list(page_type), 'HOME')::INT AS visited_home,
        list_contains(list(page_type), 'PRODUCT')::INT AS visited_product,
        list_contains(list(event_type), 'ADD_TO_CART')::INT AS added_to_cart,
        list_contains(list(page_type), 'CHECKOUT')::INT AS started_checkout,
        list_contains(list(event_type), 'PURCHASE')::INT AS completed_purchase
    FROM numbered
    GROUP BY session_id, user_id, visit
)
SELECT
    time_bucket(INTERVAL 1 HOUR, session_start) AS window_start,
    time_bucket(INTERVAL 1 HOUR, session_start) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT session_id) AS total_sessions,
    sum(visited_home)::BIGINT AS visited_home,
    sum(visited_product)::BIGINT AS visited_product,
    sum(added_to_cart)::BIGINT AS added_to_cart,
    sum(started_checkout)::BIGINT AS started_checkout,
    sum(completed_purchase)::BIGINT AS completed_purchase
FROM visits
GROUP BY ALL
