SELECT tool_name, next_tool, count(*) AS steps, count(DISTINCT session_id) AS sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY tool_name) AS share_pct,
       count(*) FILTER (WHERE next_error) AS next_errors
FROM (
  SELECT session_id, tool_name, lead(tool_name) OVER w AS next_tool, lead(result_error) OVER w AS next_error
  FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
  WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, tool_use_id))
WHERE next_tool IS NOT NULL
GROUP BY tool_name, next_tool
