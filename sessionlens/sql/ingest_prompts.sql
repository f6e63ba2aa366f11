SELECT root, uuid, session_id, text, word_count, timestamp, project_path, turns_to_complete,
       clarification_needed, tool_calls_triggered, pattern
FROM w_prompts_labelled ORDER BY root, uuid
