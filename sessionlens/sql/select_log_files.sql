SELECT file_path, regexp_extract(file_path, '^(.*)/projects/([^/]*)/([^/]*)\.jsonl$', 1) AS root,
       regexp_extract(file_path, '^(.*)/projects/([^/]*)/([^/]*)\.jsonl$', 2) AS project_path,
       regexp_extract(file_path, '^(.*)/projects/([^/]*)/([^/]*)\.jsonl$', 3) AS session_id,
       size_bytes, modified_at
FROM log_files WHERE regexp_matches(file_path, '^(.*)/projects/([^/]*)/([^/]*)\.jsonl$') ORDER BY file_path
