SELECT customer_id, customer_name, email, segment, country, region, changed_at, log_offset
FROM profile_changes
WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id)
    AND NOT is_deleted
