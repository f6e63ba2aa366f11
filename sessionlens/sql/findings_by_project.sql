, reads AS (
  SELECT session_id, file_path, count(*) AS n FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
  GROUP BY 1, 2),
wsess AS (SELECT * FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY),
retries AS (
  SELECT session_id, tool_name FROM (
    SELECT session_id, tool_name, input_summary,
           lag(tool_name) OVER w AS prev_tool, lag(input_summary) OVER w AS prev_input
    FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
    WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, tool_use_id))
  WHERE tool_name = prev_tool AND input_summary IS NOT DISTINCT FROM prev_input
    AND tool_name NOT IN ('Read', 'read')),
f AS (
  SELECT session_id, 'repeat_read' AS type, 'warning' AS severity FROM reads WHERE n >= 3
  UNION ALL SELECT session_id, 'long_session', 'info' FROM wsess WHERE user_message_count > 30
  UNION ALL SELECT session_id, 'sensitive_access', 'critical' FROM (
    SELECT DISTINCT session_id, file_path FROM w_file_access
    WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND (suffix(file_path, '.env') OR suffix(file_path, '.pem') OR contains(file_path, '.env.')
                    OR contains(file_path, 'credentials') OR contains(file_path, 'secret')
                    OR contains(file_path, 'apikey')))
  UNION ALL SELECT session_id, 'edit_retry_cycle', 'warning' FROM (
    SELECT session_id, file_path FROM w_tool_calls
    WHERE tool_name IN ('Edit', 'edit') AND file_path IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
    GROUP BY 1, 2 HAVING count(*) FILTER (WHERE result_error) >= 2)
  UNION ALL SELECT session_id, 'stale_session', 'info' FROM wsess WHERE duration_seconds > 7200
  UNION ALL SELECT session_id, 'tool_retry_no_change', 'warning' FROM (
    SELECT session_id, tool_name FROM retries GROUP BY 1, 2 HAVING count(*) >= 2))
SELECT s.project_path, f.type, f.severity, count(*) AS findings
FROM f JOIN w_sessions s ON s.session_id = f.session_id
GROUP BY 1, 2, 3 ORDER BY 1, 2
