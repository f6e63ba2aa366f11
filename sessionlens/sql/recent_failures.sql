SELECT tool_use_id, tool_name, input_summary, session_id, timestamp
FROM w_tool_calls WHERE result_error AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
ORDER BY timestamp DESC, tool_use_id LIMIT 20
