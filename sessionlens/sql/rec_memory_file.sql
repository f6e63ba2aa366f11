SELECT 'memory_file' AS rule, 'context' AS category,
       CASE WHEN reads_per_session >= 4 THEN 'high' ELSE 'medium' END AS priority, file_path AS subject,
       total_reads * 500 AS est_tokens_saved,
       CAST(json_object('file_path', file_path, 'sessions', sessions, 'reads', total_reads,
                        'reads_per_session', reads_per_session) AS VARCHAR) AS data,
       printf('Add %s to the project memory file', file_path) AS title,
       printf('%s was read %d times across %d sessions (%.1f per session).', file_path, total_reads, sessions,
              reads_per_session) AS description,
       'Summarise what the file defines in the project memory file so sessions start with it.' AS action,
       printf('Summarise the key facts of %s in a few lines for the project memory file.', file_path) AS prompt,
       printf('About %d tokens of repeated reads', total_reads * 500) AS impact
FROM (
  SELECT * FROM (
    SELECT file_path, count(DISTINCT session_id) AS sessions, count(*) AS total_reads,
           round(count(*) / count(DISTINCT session_id), 1) AS reads_per_session
    FROM w_file_access
    WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND NOT suffix(file_path, 'CLAUDE.md') AND NOT contains(file_path, '.claude/')
    GROUP BY file_path)
  WHERE sessions >= 3 AND reads_per_session > 2
  ORDER BY reads_per_session DESC, file_path LIMIT 10)
ORDER BY reads_per_session DESC, file_path
