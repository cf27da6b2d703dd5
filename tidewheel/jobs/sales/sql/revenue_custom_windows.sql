WITH sales AS (
    SELECT region, amount, transaction_time AT TIME ZONE 'UTC' AS sold FROM transactions
),
shifts (window_name, from_hour, to_hour) AS (
    VALUES ('NIGHT', -1, 6), ('MORNING', 6, 11), ('DAY', 11, 17), ('EVENING', 17, 23), ('NIGHT', 23, 30)
),
placed AS (
    SELECT
        region, amount, window_name,
        sold::DATE + to_hours(from_hour) AS opens, sold::DATE + to_hours(to_hour) AS closes
    FROM sales
    JOIN shifts ON hour(sold) >= from_hour AND hour(sold) < to_hour
    UNION ALL
    SELECT
        region, amount, 'MONTH',
        date_trunc('month', sold), date_trunc('month', sold) + INTERVAL 1 MONTH
    FROM sales
)
SELECT
    region,
    window_name,
    opens AT TIME ZONE 'UTC' AS window_start,
    closes AT TIME ZONE 'UTC' AS window_end,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM placed
GROUP BY ALL
