SELECT CAST(first_message_at AS DATE) AS day, count(*) AS sessions, sum(message_count) AS messages,
       sum(tool_call_count) AS tools, sum(total_input_tokens + total_output_tokens) AS tokens
FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 14 DAY
GROUP BY 1 ORDER BY day
