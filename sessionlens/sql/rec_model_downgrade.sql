SELECT 'model_downgrade' AS rule, 'model' AS category, 'high' AS priority,
       agent_type || ' ' || model AS subject, total_tokens * 3 // 4 AS est_tokens_saved,
       CAST(json_object('agent_type', agent_type, 'launches', launches, 'avg_msgs', round(avg_msgs, 1),
                        'total_tokens', total_tokens) AS VARCHAR) AS data,
       printf('Use a smaller model for %s subagents', agent_type) AS title,
       printf('%d %s launches on %s averaged %.1f messages.', launches, agent_type, model, avg_msgs) AS description,
       'Set a smaller model for this agent type; short tasks rarely need the largest one.' AS action,
       printf('Run the %s agent on a smaller model.', agent_type) AS prompt,
       printf('About %d tokens on the largest model', total_tokens * 3 // 4) AS impact
FROM (SELECT coalesce(agent_type, 'unknown') AS agent_type, model, count(*) AS launches,
             avg(message_count) AS avg_msgs, sum(total_tokens) AS total_tokens, avg(total_tokens) AS avg_tokens
      FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'opus') AND message_count < 10 GROUP BY 1, 2)
WHERE launches >= 2
ORDER BY subject
