, ps AS (SELECT p.period, CAST(7 AS BIGINT) AS period_days, coalesce(s.sessions, 0) AS sessions,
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
  FROM w_sessions GROUP BY 1) s ON s.period = p.period)
SELECT metric, cur AS current, prev AS previous,
       CASE WHEN coalesce(prev, 0) = 0 THEN NULL ELSE (cur - prev) / prev * 100 END AS change_pct,
       coalesce(prev, 0) = 0 AS is_new
FROM (
  SELECT 'sessions' AS metric, 0 AS ord,
         (SELECT CAST(sessions AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(sessions AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'messages' AS metric, 1 AS ord,
         (SELECT CAST(messages AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(messages AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'tool_calls' AS metric, 2 AS ord,
         (SELECT CAST(tool_calls AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(tool_calls AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'tool_errors' AS metric, 3 AS ord,
         (SELECT CAST(tool_errors AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(tool_errors AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'tokens' AS metric, 4 AS ord,
         (SELECT CAST(tokens AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(tokens AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'avg_turns' AS metric, 5 AS ord,
         (SELECT CAST(avg_turns AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(avg_turns AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'projects' AS metric, 6 AS ord,
         (SELECT CAST(projects AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(projects AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
  UNION ALL
  SELECT 'subagents' AS metric, 7 AS ord,
         (SELECT CAST(subagents AS DOUBLE) FROM ps WHERE period = 'current') AS cur,
         (SELECT CAST(subagents AS DOUBLE) FROM ps WHERE period = 'previous') AS prev
) ORDER BY ord
