, da AS (
  SELECT CAST(first_message_at AS DATE) AS day, count(*) AS sessions, sum(message_count) AS messages,
         sum(tool_call_count) AS tools, sum(total_input_tokens + total_output_tokens) AS tokens
  FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 14 DAY GROUP BY 1),
lg AS (
  SELECT 'sessions' AS metric, day, coalesce(sessions, 0) AS value FROM da
  UNION ALL SELECT 'messages', day, coalesce(messages, 0) FROM da
  UNION ALL SELECT 'tools', day, coalesce(tools, 0) FROM da
  UNION ALL SELECT 'tokens', day, coalesce(tokens, 0) FROM da),
b AS (SELECT *, min(value) OVER (PARTITION BY metric) AS lo, max(value) OVER (PARTITION BY metric) AS hi FROM lg)
SELECT metric, day, value, lo AS min, hi AS max,
       CAST(least(8, trunc((value - lo) / CASE WHEN hi = lo THEN 1.0 ELSE CAST(hi - lo AS DOUBLE) END * 8)) AS INTEGER)
         AS level
FROM b ORDER BY metric, day
