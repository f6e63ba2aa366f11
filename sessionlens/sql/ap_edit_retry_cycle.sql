SELECT 'edit_retry_cycle' AS type, 'warning' AS severity, session_id, file_path,
       printf('Edits of %s failed %d of %d times in session %s', file_path, errors, attempts,
              left(session_id, 8)) AS description,
       'Have the assistant read the file again before editing so the text it replaces matches.' AS suggestion, attempts, errors
FROM (SELECT session_id, file_path, count(*) AS attempts, count(*) FILTER (WHERE result_error) AS errors
      FROM w_tool_calls WHERE tool_name IN ('Edit', 'edit') AND file_path IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2)
WHERE errors >= 2
ORDER BY errors DESC, session_id, file_path LIMIT 10
