SELECT session_id, project_name, summary, message_count, tool_call_count,
       total_input_tokens + total_output_tokens AS total_tokens, total_cache_read,
       duration_seconds / 60.0 AS duration_minutes
FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
ORDER BY message_count DESC, session_id LIMIT 10
