SELECT 'stale_session' AS type, 'info' AS severity, session_id, CAST(NULL AS VARCHAR) AS file_path,
       printf('Session %s stayed open %.1f hours over %d turns', left(session_id, 8), hours, turns) AS description,
       'Close sessions when a task ends; long-lived context grows stale and expensive.' AS suggestion, hours, turns
FROM (SELECT session_id, duration_seconds, duration_seconds / 3600.0 AS hours, user_message_count AS turns
      FROM w_sessions WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND duration_seconds > 7200)
ORDER BY duration_seconds DESC, session_id LIMIT 10
