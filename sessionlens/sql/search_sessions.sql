SELECT row_number() OVER (ORDER BY first_message_at DESC NULLS LAST, session_id) AS position, session_id,
       project_name, summary, first_message_at, message_count, tool_call_count, duration_seconds
FROM w_sessions ORDER BY position LIMIT 25
