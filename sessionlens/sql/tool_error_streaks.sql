SELECT session_id, tool_name, arg_min(tool_use_id, n) AS first_tool_use_id, count(*) AS failures,
       min(timestamp) AS started_at, max(timestamp) AS last_failed_at,
       arg_max(next_input, n) AS success_input, max(next_time) FILTER (WHERE NOT next_error) AS succeeded_at
FROM (
  SELECT *, n - row_number() OVER (PARTITION BY session_id, tool_name ORDER BY n) AS run FROM (
    SELECT *, row_number() OVER w AS n, lead(timestamp) OVER w AS next_time, lead(input_summary) OVER w AS next_input,
           lead(result_error) OVER w AS next_error
    FROM w_tool_calls WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY session_id, tool_name ORDER BY timestamp, tool_use_id))
  WHERE result_error)
GROUP BY session_id, tool_name, run HAVING count(*) >= 2
