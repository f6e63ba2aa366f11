SELECT 'model_waste' AS type, 'info' AS severity, CAST(NULL AS VARCHAR) AS session_id,
       CAST(NULL AS VARCHAR) AS file_path,
       printf('%d %s subagents on %s finished in %.1f messages on average', launches, coalesce(agent_type, 'untyped'),
              model, avg_messages) AS description,
       'Run short subagent tasks on a smaller, cheaper model.' AS suggestion, agent_type, model, launches, avg_messages
FROM (SELECT agent_type, model, count(*) AS launches, avg(message_count) AS avg_messages
      FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'opus') AND message_count < 5
      GROUP BY 1, 2 HAVING count(*) >= 2)
ORDER BY launches DESC, agent_type NULLS LAST, model
