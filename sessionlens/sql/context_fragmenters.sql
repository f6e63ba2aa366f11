SELECT file_path, count(*) AS total_reads, count(*) FILTER (WHERE repeat_count > 1) AS repeat_reads,
       count(DISTINCT session_id) AS sessions
FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
GROUP BY file_path HAVING count(*) FILTER (WHERE repeat_count > 1) >= 3
ORDER BY repeat_reads DESC, file_path LIMIT 15
