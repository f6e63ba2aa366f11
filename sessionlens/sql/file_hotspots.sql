SELECT file_path, count(DISTINCT session_id) AS sessions_accessed, count(*) AS total_accesses,
       count(*) FILTER (WHERE access_type = 'read') AS reads, count(*) FILTER (WHERE access_type = 'edit') AS edits,
       count(*) FILTER (WHERE repeat_count > 1) AS duplicate_reads
FROM w_file_access GROUP BY file_path ORDER BY total_accesses DESC, file_path
