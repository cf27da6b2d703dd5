WITH cleaned AS (
    SELECT
        log_offset,
        card_number,
        nullif(regexp_extract(translate(card_number, ' -', ''), '^[0-9]{13,19}$'), '') AS digits
    FROM transactions
),
weighted AS (
    SELECT *, [reverse(digits)[i]::INT * (2 - i % 2) FOR i IN range(1, len(digits) + 1)] AS terms
    FROM cleaned
)
SELECT
    log_offset,
    CASE
        WHEN card_number IS NULL THEN 'MISSING'
        WHEN digits IS NULL THEN 'MALFORMED'
        WHEN list_sum([if(term > 9, term - 9, term) FOR term IN terms]) % 10 = 0 THEN 'VALID'
        ELSE 'BAD_CHECKSUM'
    END AS card_status,
    repeat('*', len(digits) - 4) || right(digits, 4) AS masked_card
FROM weighted
