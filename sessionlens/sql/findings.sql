, d0 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 0 AS det,
         row_number() OVER (ORDER BY reads DESC, session_id, file_path) AS rk
  FROM (
    SELECT 'repeat_read' AS type, 'warning' AS severity, session_id, file_path,
           printf('%s was read %d times in session %s', file_path, reads, left(session_id, 8)) AS description,
           'Keep the facts you need from this file in the conversation or the project memory file instead of reading it again.' AS suggestion, reads
    FROM (SELECT session_id, file_path, count(*) AS reads FROM w_file_access
          WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2 HAVING count(*) >= 3)
    ORDER BY reads DESC, session_id, file_path LIMIT 20)),
d1 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 1 AS det,
         row_number() OVER (ORDER BY user_message_count DESC, session_id) AS rk
  FROM (
    SELECT 'long_session' AS type, 'info' AS severity, session_id, CAST(NULL AS VARCHAR) AS file_path,
           printf('Session %s in %s ran %d user turns', left(session_id, 8), coalesce(project_name, 'unknown'),
                  user_message_count) AS description,
           'Split long work into focused sessions; start fresh once a task is done.' AS suggestion, user_message_count
    FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND user_message_count > 30
    ORDER BY user_message_count DESC, session_id LIMIT 10)),
d2 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 2 AS det,
         row_number() OVER (ORDER BY accesses DESC, session_id, file_path) AS rk
  FROM (
    SELECT 'sensitive_access' AS type, 'critical' AS severity, session_id, file_path,
           printf('%s, which may hold secrets, was accessed %d times in session %s', file_path, accesses,
                  left(session_id, 8)) AS description,
           'Keep secrets out of the assistant''s reach: add the file to the ignore list and use environment variables or a secret manager.' AS suggestion, accesses
    FROM (SELECT session_id, file_path, count(*) AS accesses FROM w_file_access
          WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND (suffix(file_path, '.env') OR suffix(file_path, '.pem') OR contains(file_path, '.env.')
                          OR contains(file_path, 'credentials') OR contains(file_path, 'secret')
                          OR contains(file_path, 'apikey'))
          GROUP BY 1, 2)
    ORDER BY accesses DESC, session_id, file_path)),
d3 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 3 AS det,
         row_number() OVER (ORDER BY errors DESC, tool_name) AS rk
  FROM (
    SELECT 'tool_failure_rate' AS type, 'warning' AS severity, CAST(NULL AS VARCHAR) AS session_id,
           CAST(NULL AS VARCHAR) AS file_path,
           printf('%s failed %d of %d calls (%d%%)', tool_name, errors, calls, error_pct) AS description,
           'Look at the failing calls'' inputs; give the assistant the exact paths, commands or patterns it keeps getting wrong.' AS suggestion, tool_name, calls, errors, error_pct
    FROM (SELECT tool_name, count(*) AS calls, count(*) FILTER (WHERE result_error) AS errors,
                 CAST(floor(100.0 * count(*) FILTER (WHERE result_error) / count(*)) AS BIGINT) AS error_pct
          FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1)
    WHERE errors > 3 AND CAST(errors AS DOUBLE) / calls > 0.2
    ORDER BY errors DESC, tool_name)),
d4 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 4 AS det,
         row_number() OVER (ORDER BY errors DESC, session_id, file_path) AS rk
  FROM (
    SELECT 'edit_retry_cycle' AS type, 'warning' AS severity, session_id, file_path,
           printf('Edits of %s failed %d of %d times in session %s', file_path, errors, attempts,
                  left(session_id, 8)) AS description,
           'Have the assistant read the file again before editing so the text it replaces matches.' AS suggestion, attempts, errors
    FROM (SELECT session_id, file_path, count(*) AS attempts, count(*) FILTER (WHERE result_error) AS errors
          FROM w_tool_calls WHERE tool_name IN ('Edit', 'edit') AND file_path IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2)
    WHERE errors >= 2
    ORDER BY errors DESC, session_id, file_path LIMIT 10)),
d5 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 5 AS det,
         row_number() OVER (ORDER BY hours DESC, session_id) AS rk
  FROM (
    SELECT 'stale_session' AS type, 'info' AS severity, session_id, CAST(NULL AS VARCHAR) AS file_path,
           printf('Session %s stayed open %.1f hours over %d turns', left(session_id, 8), hours, turns) AS description,
           'Close sessions when a task ends; long-lived context grows stale and expensive.' AS suggestion, hours, turns
    FROM (SELECT session_id, duration_seconds, duration_seconds / 3600.0 AS hours, user_message_count AS turns
          FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND duration_seconds > 7200)
    ORDER BY duration_seconds DESC, session_id LIMIT 10)),
d6 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 6 AS det,
         row_number() OVER (ORDER BY retries DESC, session_id, tool_name) AS rk
  FROM (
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
    ORDER BY retries DESC, session_id, tool_name LIMIT 10)),
d7 AS (
  SELECT type, severity, session_id, file_path, description, suggestion, 7 AS det,
         row_number() OVER (ORDER BY launches DESC, agent_type NULLS LAST, model) AS rk
  FROM (
    SELECT 'model_waste' AS type, 'info' AS severity, CAST(NULL AS VARCHAR) AS session_id,
           CAST(NULL AS VARCHAR) AS file_path,
           printf('%d %s subagents on %s finished in %.1f messages on average', launches, coalesce(agent_type, 'untyped'),
                  model, avg_messages) AS description,
           'Run short subagent tasks on a smaller, cheaper model.' AS suggestion, agent_type, model, launches, avg_messages
    FROM (SELECT agent_type, model, count(*) AS launches, avg(message_count) AS avg_messages
          FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'opus') AND message_count < 5
          GROUP BY 1, 2 HAVING count(*) >= 2)
    ORDER BY launches DESC, agent_type NULLS LAST, model)),
all_findings AS (
  SELECT row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 ELSE 2 END, det, rk)
           AS position, type, severity, session_id, file_path, description, suggestion
  FROM (SELECT * FROM d0
  UNION ALL SELECT * FROM d1
  UNION ALL SELECT * FROM d2
  UNION ALL SELECT * FROM d3
  UNION ALL SELECT * FROM d4
  UNION ALL SELECT * FROM d5
  UNION ALL SELECT * FROM d6
  UNION ALL SELECT * FROM d7))
SELECT * FROM all_findings ORDER BY position
