SELECT project_name, count(*) AS sessions, sum(message_count) AS msgs, sum(tool_call_count) AS tools
FROM w_sessions WHERE project_name IS NOT NULL AND first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY project_name ORDER BY sessions DESC, project_name LIMIT 10
