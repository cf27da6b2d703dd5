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
),
fractions AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, session_start) AS window_start,
        unnest([
            {name: 'overall_conversion_rate', n: sum(completed_purchase), d: count(DISTINCT session_id)},
            {name: 'home_to_product_rate', n: sum(visited_product), d: count(DISTINCT session_id)},
            {name: 'product_to_cart_rate', n: sum(added_to_cart), d: sum(visited_product)},
            {name: 'cart_to_checkout_rate', n: sum(started_checkout), d: sum(added_to_cart)},
            {name: 'checkout_to_purchase_rate', n: sum(completed_purchase), d: sum(started_checkout)}
        ]) AS rate
    FROM visits
    GROUP BY window_start
)
SELECT
    rate.name AS metric_name,
    (((20000 * rate.n + rate.d) // nullif(2 * rate.d, 0))::BIGINT * 0.0001)::DECIMAL(18, 4)
        AS metric_value,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end
FROM fractions
