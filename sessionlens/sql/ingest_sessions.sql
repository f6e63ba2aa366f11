SELECT session_id, project_path, project_name, first_message_at, last_message_at, duration_seconds,
       message_count, user_message_count, assistant_msg_count, tool_call_count, tool_error_count, compaction_count,
       models_used, primary_model, total_input_tokens, total_output_tokens, total_cache_read, total_cache_create,
       subagent_count, summary, file_path
FROM w_sessions ORDER BY session_id
