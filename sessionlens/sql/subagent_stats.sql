SELECT agent_type, model, count(*) AS launches, avg(message_count) AS avg_messages,
       avg(duration_seconds) AS avg_duration_sec, sum(total_tokens) AS total_tokens
FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY agent_type, model ORDER BY launches DESC, agent_type NULLS LAST, model NULLS LAST
