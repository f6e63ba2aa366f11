SELECT greatest(20, least(100, CAST(trunc(100 - h.n * 1.5) AS INTEGER))) AS health_score FROM (SELECT count(*) AS n FROM (SELECT session_id, file_path FROM w_file_access
       WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY session_id, file_path HAVING count(*) >= 5)) h
