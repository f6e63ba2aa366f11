SELECT model, count(*) AS launches, sum(message_count) AS msgs, sum(total_tokens) AS tokens,
       sum(tool_call_count) AS tools, avg(message_count) AS avg_msgs
FROM w_subagents
WHERE model IS NOT NULL AND session_id IN (SELECT session_id FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY)
GROUP BY model ORDER BY launches DESC, model
