-- The conversations table kept current by a stream equals the batch roll-up.
SELECT * FROM ({{conversation_summary}})
