SELECT p.period, CAST(7 AS BIGINT) AS period_days, coalesce(s.sessions, 0) AS sessions,
       coalesce(s.messages, 0) AS messages, coalesce(s.tool_calls, 0) AS tool_calls,
       coalesce(s.tool_errors, 0) AS tool_errors, coalesce(s.tokens, 0) AS tokens,
       coalesce(s.avg_turns, 0.0) AS avg_turns, coalesce(s.projects, 0) AS projects,
       coalesce(s.subagents, 0) AS subagents
FROM (VALUES ('current', 0), ('previous', 1)) p(period, ord)
LEFT JOIN (
  SELECT CASE WHEN first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND first_message_at < (SELECT as_of_ts FROM w_bound) THEN 'current'
              WHEN first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 14 DAY AND first_message_at < (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY THEN 'previous' END AS period,
         count(*) AS sessions, sum(message_count) AS messages, sum(tool_call_count) AS tool_calls,
         sum(tool_error_count) AS tool_errors, sum(total_input_tokens + total_output_tokens) AS tokens,
         avg(user_message_count) AS avg_turns, count(DISTINCT project_name) AS projects,
         sum(subagent_count) AS subagents
  FROM w_sessions GROUP BY 1) s ON s.period = p.period
ORDER BY p.ord
