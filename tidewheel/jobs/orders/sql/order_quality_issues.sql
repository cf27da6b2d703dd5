WITH judged AS (
    SELECT
        order_id,
        CASE
            WHEN quantity <= 0 THEN ['INVALID_QUANTITY', 'Quantity: ' || quantity]
            WHEN unit_price <= 0 THEN ['INVALID_PRICE', 'Price: ' || unit_price]
            WHEN customers.customer_id IS NULL THEN ['UNKNOWN_CUSTOMER', 'Customer ID: ' || o.customer_id]
            WHEN products.product_id IS NULL THEN ['UNKNOWN_PRODUCT', 'Product ID: ' || o.product_id]
        END AS issue
    FROM raw_orders AS o
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
)
SELECT
    order_id || '-1746057600' AS issue_id,
    order_id,
    issue[1] AS issue_type,
    issue[2] AS issue_description,
    TIMESTAMPTZ '2025-05-01 00:00:00+00' AS detected_at
FROM judged
WHERE issue IS NOT NULL
