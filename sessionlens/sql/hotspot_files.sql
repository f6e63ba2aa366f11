SELECT file_path, count(*) AS total_reads, count(DISTINCT session_id) AS sessions,
       count(*) / count(DISTINCT session_id) AS reads_per_session
FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY file_path ORDER BY total_reads DESC, file_path LIMIT 20
