SELECT session_id, project_name, summary, user_message_count, tool_call_count,
       array_to_string(models_used, ', ') AS models, first_message_at, round(duration_seconds / 60.0, 1) AS minutes,
       total_input_tokens + total_output_tokens AS total_tokens
FROM w_sessions ORDER BY first_message_at DESC NULLS LAST, session_id LIMIT 20
