SELECT tool_use_id, session_id, message_uuid, agent_id, tool_name, input_summary, timestamp, result_error,
       result_length, file_path, duration_ms
FROM w_tool_calls ORDER BY tool_use_id
