SELECT 'edit_retry' AS rule, 'session' AS category, 'medium' AS priority,
       file_path || ' ' || session_id AS subject, errors * 2000 AS est_tokens_saved,
       CAST(json_object('file_path', file_path, 'session_id', left(session_id, 8), 'errors', errors,
                        'attempts', attempts) AS VARCHAR) AS data,
       printf('Read %s before editing it', file_path) AS title,
       printf('%d of %d edits of %s failed in session %s.', errors, attempts, file_path, left(session_id, 8))
         AS description,
       'Re-read the file right before an edit so the replaced text matches exactly.' AS action,
       printf('Read %s again, then make the edit.', file_path) AS prompt,
       printf('About %d tokens of failed edits', errors * 2000) AS impact
FROM (SELECT session_id, file_path, count(*) AS attempts, count(*) FILTER (WHERE result_error) AS errors
      FROM w_tool_calls WHERE tool_name IN ('Edit', 'edit') AND file_path IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
      GROUP BY 1, 2 HAVING count(*) FILTER (WHERE result_error) >= 2
      ORDER BY errors DESC, session_id, file_path LIMIT 10)
ORDER BY errors DESC, session_id, file_path
