SELECT 'tool_retry_no_change' AS type, 'warning' AS severity, session_id,
       CAST(NULL AS VARCHAR) AS file_path,
       printf('%s was re-run %d times with unchanged input in session %s', tool_name, retries,
              left(session_id, 8)) AS description,
       'When a call fails, change the input or the approach instead of repeating it.' AS suggestion, tool_name, retries
FROM (
  SELECT session_id, tool_name, count(*) AS retries FROM (
    SELECT session_id, tool_name, input_summary,
           lag(tool_name) OVER w AS prev_tool, lag(input_summary) OVER w AS prev_input
    FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
    WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, tool_use_id))
  WHERE tool_name = prev_tool AND input_summary IS NOT DISTINCT FROM prev_input AND tool_name NOT IN ('Read', 'read')
  GROUP BY 1, 2 HAVING count(*) >= 2)
ORDER BY retries DESC, session_id, tool_name LIMIT 10
