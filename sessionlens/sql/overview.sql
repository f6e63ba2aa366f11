SELECT count(*) AS sessions, coalesce(sum(message_count), 0) AS messages,
       coalesce(sum(tool_call_count), 0) AS tool_calls, coalesce(sum(tool_error_count), 0) AS tool_errors,
       coalesce(sum(total_input_tokens + total_output_tokens), 0) AS tokens,
       coalesce(sum(total_cache_read), 0) AS cache_reads, coalesce(avg(user_message_count), 0.0) AS avg_turns,
       count(DISTINCT project_name) AS projects,
       CASE WHEN coalesce(sum(tool_call_count), 0) = 0 THEN 0
            ELSE CAST(floor(100.0 * sum(tool_error_count) / sum(tool_call_count)) AS BIGINT) END AS error_pct,
       CASE WHEN coalesce(sum(total_cache_read) + sum(total_input_tokens) + sum(total_output_tokens), 0) = 0 THEN 0.0
            ELSE sum(total_cache_read) / (sum(total_cache_read) + sum(total_input_tokens) + sum(total_output_tokens))
       END AS cache_share
FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
