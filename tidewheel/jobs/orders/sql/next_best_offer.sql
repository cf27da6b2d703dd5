WITH owns AS (
    SELECT DISTINCT customer_id, product_id
    FROM raw_orders
    WHERE order_status = 'CREATED' AND quantity > 0
        AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
neighbours AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS affinity
    FROM owns AS a
    JOIN owns AS b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY affinity DESC, neighbour) <= 20
),
candidates AS (
    SELECT customer_id, neighbour AS product_id, sum(affinity)::BIGINT AS score
    FROM owns
    JOIN neighbours USING (product_id)
    GROUP BY 1, 2
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS offer_rank,
    product_id,
    score
FROM candidates
ANTI JOIN owns USING (customer_id, product_id)
QUALIFY offer_rank <= 3
