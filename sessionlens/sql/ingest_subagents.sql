SELECT agent_id, session_id, agent_type, model, prompt_summary, message_count, tool_call_count, total_tokens,
       started_at, ended_at, duration_seconds
FROM w_subagents ORDER BY agent_id
