SELECT 'long_session' AS type, 'info' AS severity, session_id, CAST(NULL AS VARCHAR) AS file_path,
       printf('Session %s in %s ran %d user turns', left(session_id, 8), coalesce(project_name, 'unknown'),
              user_message_count) AS description,
       'Split long work into focused sessions; start fresh once a task is done.' AS suggestion, user_message_count
FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND user_message_count > 30
ORDER BY user_message_count DESC, session_id LIMIT 10
