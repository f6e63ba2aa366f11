, cand AS (
  SELECT * FROM (
    SELECT file_path, count(DISTINCT session_id) AS sessions, count(*) AS total_reads,
           round(count(*) / count(DISTINCT session_id), 1) AS reads_per_session
    FROM w_file_access
    WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY AND NOT suffix(file_path, 'CLAUDE.md') AND NOT contains(file_path, '.claude/')
    GROUP BY file_path)
  WHERE sessions >= 3 AND reads_per_session > 3
  ORDER BY reads_per_session DESC, file_path LIMIT 10),
frag AS (
  SELECT file_path, count(*) AS total_reads, count(*) FILTER (WHERE repeat_count > 1) AS repeat_reads,
         count(DISTINCT session_id) AS sessions
  FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY
  GROUP BY file_path HAVING count(*) FILTER (WHERE repeat_count > 1) >= 3
  ORDER BY repeat_reads DESC, file_path LIMIT 10),
u AS (
  SELECT 0 AS part, -reads_per_session AS k, 'candidate' AS kind, file_path,
         CASE WHEN suffix(file_path, '.tsx') OR suffix(file_path, '.ts') OR suffix(file_path, '.jsx')
                   OR suffix(file_path, '.js') THEN 'component API'
              WHEN suffix(file_path, '.py') THEN 'module purpose'
              WHEN suffix(file_path, '.md') THEN 'inline or link' END AS hint,
         sessions, total_reads, reads_per_session, CAST(NULL AS BIGINT) AS repeat_reads
  FROM cand
  UNION ALL
  SELECT 1, -CAST(repeat_reads AS DOUBLE), 'fragmenter', file_path, NULL, sessions, total_reads, NULL, repeat_reads
  FROM frag)
SELECT row_number() OVER (ORDER BY part, k, file_path) AS position, kind, file_path, hint, sessions, total_reads,
       reads_per_session, repeat_reads
FROM u ORDER BY position
