SELECT region, segment, count(*) AS customer_count
FROM profile_changes
WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id)
    AND NOT is_deleted
GROUP BY ALL
