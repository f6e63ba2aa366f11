SELECT project_name, count(*) AS sessions, sum(tool_call_count) AS total_tools,
       sum(tool_error_count) AS total_errors, round(100.0 * sum(tool_error_count) / sum(tool_call_count), 1) AS error_rate
FROM w_sessions WHERE tool_call_count > 0 AND first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
GROUP BY project_name HAVING sum(tool_error_count) > 5
ORDER BY error_rate DESC, project_name LIMIT 10
