-- DuckDB lower-cases one character at a time, so this differs from the job on the dotted capital I
-- and on a word-final capital sigma.
SELECT word, count(*) AS count
FROM (
    SELECT
        unnest(regexp_extract_all(lower(text), '[\pL\p{Nl}\pM\p{Nd}\p{Pc}\x{200C}\x{200D}]+')) AS word
    FROM documents
)
GROUP BY ALL
