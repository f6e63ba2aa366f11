SELECT file_path, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE repeat_count > 1) AS repeat_count, count(*) AS total_reads
FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY file_path HAVING count(*) FILTER (WHERE repeat_count > 1) > 0
ORDER BY repeat_count DESC, file_path LIMIT 20
