SELECT 'repeat_read' AS type, 'warning' AS severity, session_id, file_path,
       printf('%s was read %d times in session %s', file_path, reads, left(session_id, 8)) AS description,
       'Keep the facts you need from this file in the conversation or the project memory file instead of reading it again.' AS suggestion, reads
FROM (SELECT session_id, file_path, count(*) AS reads FROM w_file_access
      WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2 HAVING count(*) >= 3)
ORDER BY reads DESC, session_id, file_path LIMIT 20
