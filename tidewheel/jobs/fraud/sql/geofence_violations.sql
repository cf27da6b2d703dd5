WITH located AS (
    SELECT
        t.log_offset, t.transaction_id, t.user_id, c.fence_km,
        CASE WHEN c.home_lat BETWEEN -90 AND 90 THEN radians(c.home_lat) END AS home_phi,
        CASE WHEN c.home_lon BETWEEN -180 AND 180 THEN radians(c.home_lon) END AS home_lambda,
        try_cast(split_part(t.location, ',', 1) AS DOUBLE) AS lat,
        try_cast(split_part(t.location, ',', 2) AS DOUBLE) AS lon,
        CASE WHEN lat BETWEEN -90 AND 90 THEN radians(lat) END AS place_phi,
        CASE WHEN lon BETWEEN -180 AND 180 THEN radians(lon) END AS place_lambda
    FROM transactions AS t
    JOIN customers AS c ON c.customer_id = t.user_id
    WHERE regexp_full_match(t.location, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
        AND isfinite(c.home_lat + c.home_lon + c.fence_km)
),
angles AS (
    SELECT
        *,
        sin((place_phi - home_phi) / 2) ** 2
            + cos(home_phi) * cos(place_phi) * sin((place_lambda - home_lambda) / 2) ** 2 AS h
    FROM located
)
SELECT log_offset, transaction_id, user_id, 2 * 6371 * asin(sqrt(least(h, 1))) AS distance_km, fence_km
FROM angles
WHERE h IS NOT NULL AND distance_km > fence_km
