, chosen AS (SELECT min(session_id) AS sid FROM w_sessions WHERE starts_with(session_id, 'a'))
SELECT s.session_id, s.project_name, s.summary, s.duration_seconds / 60.0 AS duration_minutes, s.message_count,
       s.tool_error_count, s.total_input_tokens + s.total_output_tokens AS total_tokens, s.total_cache_read,
       c.tool_name, coalesce(c.calls, 0) AS calls, coalesce(c.errors, 0) AS errors
FROM w_sessions s JOIN chosen ON s.session_id = chosen.sid
LEFT JOIN (SELECT session_id, tool_name, count(*) AS calls, count(*) FILTER (WHERE result_error) AS errors
           FROM w_tool_calls GROUP BY 1, 2) c ON c.session_id = s.session_id
ORDER BY calls DESC, c.tool_name NULLS LAST
