-- After merging the later batch, the table equals the roll-up of all messages.
SELECT * FROM ({{conversation_summary}})
