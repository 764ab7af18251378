-- Connected components of who messaged whom, by recursive reachability.
WITH RECURSIVE e AS (
  SELECT from_id AS a, to_id AS b FROM chat_messages WHERE from_id IS NOT NULL AND to_id IS NOT NULL
  UNION SELECT to_id, from_id FROM chat_messages WHERE from_id IS NOT NULL AND to_id IS NOT NULL
  UNION SELECT from_id, from_id FROM chat_messages WHERE from_id IS NOT NULL AND to_id IS NOT NULL
  UNION SELECT to_id, to_id FROM chat_messages WHERE from_id IS NOT NULL AND to_id IS NOT NULL
),
reach(src, dst) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.src, e.b FROM reach r JOIN e ON e.a = r.dst
),
comp AS (SELECT src AS participant_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT participant_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
