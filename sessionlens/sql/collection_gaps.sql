SELECT coalesce(f.file_path, r.file_path) AS file_path, f.size_bytes AS listed_bytes, coalesce(r.bytes, 0) AS received_bytes,
       coalesce(r.missing, 0) AS missing_lines,
       CASE WHEN f.file_path IS NULL THEN 'unlisted' WHEN f.size_bytes > 0 AND r.file_path IS NULL THEN 'missing'
            WHEN r.missing > 0 THEN 'gaps' WHEN coalesce(r.bytes, 0) < f.size_bytes THEN 'short'
            WHEN coalesce(r.bytes, 0) > f.size_bytes THEN 'grown' ELSE 'complete' END AS state
FROM (SELECT file_path, arg_max(size_bytes, modified_at) AS size_bytes FROM log_files
      WHERE file_path NOT LIKE '%/stats-cache.json' GROUP BY file_path) f
FULL JOIN (
  SELECT file_path, sum(n) AS bytes, max(line_no) + 1 - count(*) AS missing
  FROM (SELECT file_path, line_no, any_value(strlen(line)) + 1 AS n
        FROM (FROM session_lines UNION ALL FROM subagent_lines UNION ALL FROM history_lines) GROUP BY file_path, line_no)
  GROUP BY file_path) r ON r.file_path = f.file_path
