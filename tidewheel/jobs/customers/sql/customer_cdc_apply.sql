SELECT
    customer_id, customer_name, email, segment, country,
    if(customer_id IN (SELECT customer_id FROM customers), 'UPDATED', 'INSERTED') AS origin,
    log_offset AS last_offset
FROM profile_changes
WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id)
    AND NOT is_deleted
UNION ALL
SELECT customer_id, customer_name, email, segment, country, 'SNAPSHOT', NULL
FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM profile_changes)
