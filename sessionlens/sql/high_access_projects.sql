SELECT s.project_name, count(DISTINCT f.session_id) AS sessions, count(*) AS total_reads,
       count(DISTINCT f.file_path) AS unique_files
FROM w_file_access f JOIN w_sessions s ON s.session_id = f.session_id
WHERE f.access_type = 'read' AND f.timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
GROUP BY s.project_name HAVING count(*) >= 10
ORDER BY total_reads DESC, s.project_name LIMIT 15
