SELECT regexp_replace(file_path, '/[^/]*$', '') AS directory, count(*) AS total_reads,
       count(DISTINCT session_id) AS sessions, count(DISTINCT file_path) AS unique_files
FROM w_file_access
WHERE access_type = 'read' AND contains(file_path, '/') AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
  AND regexp_replace(file_path, '/[^/]*$', '') || '/CLAUDE.md' NOT IN (SELECT file_path FROM w_file_access)
GROUP BY 1 HAVING count(*) >= 10
