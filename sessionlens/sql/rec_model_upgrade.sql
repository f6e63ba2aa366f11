SELECT 'model_upgrade' AS rule, 'model' AS category, 'low' AS priority,
       agent_type || ' ' || model AS subject, CAST(NULL AS BIGINT) AS est_tokens_saved,
       CAST(json_object('agent_type', agent_type, 'launches', launches, 'avg_msgs', round(avg_msgs, 1),
                        'avg_tokens_per_launch', CAST(round_even(avg_tokens, 0) AS BIGINT)) AS VARCHAR) AS data,
       printf('Try a larger model for %s subagents', agent_type) AS title,
       printf('%d %s launches on %s averaged %.1f messages and %.0f tokens.', launches, agent_type, model, avg_msgs,
              avg_tokens) AS description,
       'Long runs on the smallest model may finish sooner, and cheaper overall, on a stronger one.' AS action,
       printf('Run the %s agent on a larger model and compare.', agent_type) AS prompt,
       'Fewer turns per task' AS impact
FROM (SELECT coalesce(agent_type, 'unknown') AS agent_type, model, count(*) AS launches,
             avg(message_count) AS avg_msgs, sum(total_tokens) AS total_tokens, avg(total_tokens) AS avg_tokens
      FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'haiku') AND message_count > 30 GROUP BY 1, 2)
WHERE launches >= 3 AND avg_tokens > 5000
ORDER BY subject
