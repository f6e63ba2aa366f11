SELECT 'sensitive_access' AS type, 'critical' AS severity, session_id, file_path,
       printf('%s, which may hold secrets, was accessed %d times in session %s', file_path, accesses,
              left(session_id, 8)) AS description,
       'Keep secrets out of the assistant''s reach: add the file to the ignore list and use environment variables or a secret manager.' AS suggestion, accesses
FROM (SELECT session_id, file_path, count(*) AS accesses FROM w_file_access
      WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND (suffix(file_path, '.env') OR suffix(file_path, '.pem') OR contains(file_path, '.env.')
                      OR contains(file_path, 'credentials') OR contains(file_path, 'secret')
                      OR contains(file_path, 'apikey'))
      GROUP BY 1, 2)
ORDER BY accesses DESC, session_id, file_path
