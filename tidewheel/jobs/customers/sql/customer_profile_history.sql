WITH kept AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM profile_changes
    WHERE log_offset IN (SELECT max(log_offset) FROM profile_changes GROUP BY customer_id, changed_at)
)
SELECT
    customer_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    customer_name, email, segment, country, region
FROM kept
WHERE NOT is_deleted
