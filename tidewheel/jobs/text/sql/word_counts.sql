WITH lines AS (
    SELECT unnest(string_split(text, chr(10))) AS line FROM documents
),
pieces AS (
    SELECT unnest(string_split(regexp_replace(line, '[^A-Za-z0-9 \t\v\f\r]', '', 'g'), ' ')) AS piece
    FROM lines
)
SELECT lower(piece) AS word, count(*) AS count
FROM pieces
WHERE piece <> ''
GROUP BY ALL
