WITH read_pages AS (
    SELECT
        industry, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start, page_url, count(*) AS n
    FROM clickstream
    WHERE page_url IS NOT NULL AND contains(flags, 'ARTICLE')
    GROUP BY ALL
)
SELECT
    industry,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    array_to_string(list(page_url ORDER BY n DESC, page_url)[1:100], chr(10)) AS top_articles
FROM read_pages
GROUP BY industry, window_start
