WITH kept AS (
    SELECT DISTINCT ON (conv_id, turn) *
    FROM conversations
    WHERE turn IS NOT NULL AND text IS NOT NULL AND role IS NOT NULL
    ORDER BY conv_id, turn, role, text
)
SELECT
    conv_id,
    turn,
    role,
    count(*) OVER earlier::INT AS context_turns,
    coalesce(string_agg(role || ': ' || text, chr(10)) OVER earlier, '') AS context
FROM kept
WINDOW earlier AS (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
