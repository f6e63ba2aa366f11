, held AS (SELECT DISTINCT stem AS session_id, uuid FROM w_msg_rows WHERE src = 'session'),
links AS (SELECT DISTINCT a.session_id AS a, b.session_id AS b FROM held a JOIN held b ON a.uuid = b.uuid AND a.uuid <> ''),
reached AS (
  WITH RECURSIVE reach(a, b) AS (
    SELECT DISTINCT session_id, session_id FROM held
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
  SELECT a AS session_id, min(b) AS conversation_id FROM reach GROUP BY a)
SELECT r.conversation_id, list_sort(list(DISTINCT r.session_id)) AS session_ids,
       count(*) FILTER (WHERE m.role IN ('user', 'assistant')) AS messages,
       coalesce(sum(m.input_tokens), 0) AS input_tokens, coalesce(sum(m.output_tokens), 0) AS output_tokens,
       min(m.timestamp) AS started_at, max(m.timestamp) AS ended_at
FROM reached r LEFT JOIN w_messages m USING (session_id)
GROUP BY r.conversation_id
