WITH kept AS (
    SELECT DISTINCT ON (conv_id, turn) *
    FROM conversations
    WHERE turn IS NOT NULL AND text IS NOT NULL AND role IN ('user', 'assistant')
    ORDER BY conv_id, turn, role, text
)
SELECT
    asked.conv_id, asked.turn, asked.text AS user_input, answered.text AS bot_response,
    'ChatBot' AS bot_name, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS logged_at
FROM kept AS asked
ASOF JOIN kept AS answered ON answered.conv_id = asked.conv_id AND answered.turn > asked.turn
WHERE asked.role || '>' || answered.role = 'user>assistant'
