SELECT 'reduce_rereads' AS rule, 'context' AS category,
       CASE WHEN reads >= 8 THEN 'high' ELSE 'medium' END AS priority, file_path || ' ' || session_id AS subject,
       (reads - 1) * 800 AS est_tokens_saved,
       CAST(json_object('file_path', file_path, 'session_id', left(session_id, 8), 'reads_in_session', reads)
            AS VARCHAR) AS data,
       printf('Stop re-reading %s', file_path) AS title,
       printf('%s was read %d times in session %s.', file_path, reads, left(session_id, 8)) AS description,
       'Ask for the relevant section once and refer back to it instead of reading the whole file again.'
         AS action,
       printf('Read %s once and keep the parts you need in mind for the rest of the task.', file_path) AS prompt,
       printf('About %d tokens', (reads - 1) * 800) AS impact
FROM (SELECT file_path, session_id, count(*) AS reads FROM w_file_access
      WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2 HAVING count(*) >= 5
      ORDER BY reads DESC, file_path, session_id LIMIT 10)
ORDER BY reads DESC, file_path, session_id
