SELECT * FROM (
  SELECT file_path, count(DISTINCT session_id) AS sessions, count(*) AS total_reads,
         round(count(*) / count(DISTINCT session_id), 1) AS reads_per_session
  FROM w_file_access
  WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
    AND NOT suffix(file_path, 'CLAUDE.md') AND NOT contains(file_path, '.claude/')
  GROUP BY file_path)
WHERE sessions >= 3 AND reads_per_session > 3
ORDER BY reads_per_session DESC, file_path LIMIT 15
