SELECT 'session_hygiene' AS rule, 'session' AS category,
       CASE WHEN turns > 100 OR hours > 10 THEN 'high' ELSE 'medium' END AS priority, session_id AS subject,
       CAST(NULL AS BIGINT) AS est_tokens_saved,
       CAST(json_object('session_id', left(session_id, 8), 'project', project, 'turns', turns,
                        'hours', round(hours, 1)) AS VARCHAR) AS data,
       printf('Split session %s', left(session_id, 8)) AS title,
       printf('Session %s in %s ran %d turns over %.1f hours.', left(session_id, 8), project, turns, hours)
         AS description,
       'Start a new session per task and carry over a short summary instead of the whole history.' AS action,
       'Summarise where we are in five bullet points so I can continue in a fresh session.' AS prompt,
       'Smaller context per turn' AS impact
FROM (SELECT session_id, user_message_count AS turns, duration_seconds / 3600.0 AS hours,
             CASE WHEN coalesce(project_name, '') = '' THEN 'unknown' ELSE project_name END AS project
      FROM w_sessions
      WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND (user_message_count > 40 OR duration_seconds > 10800)
      ORDER BY user_message_count DESC, session_id LIMIT 10)
ORDER BY turns DESC, session_id
