SELECT root, date, message_count, session_count, tool_call_count, tokens_by_model, total_tokens,
       CAST(NULL AS DOUBLE) AS cache_efficiency, CAST(NULL AS DOUBLE) AS avg_turns_per_session,
       CAST(NULL AS DOUBLE) AS avg_tokens_per_turn
FROM w_daily_stats ORDER BY root, date
