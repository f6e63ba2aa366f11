, w_memory AS (
  SELECT m.file_path AS memory_file, left(m.file_path, length(m.file_path) - 10) AS folder, max(u.ts) AS last_updated_at
  FROM (SELECT DISTINCT file_path FROM w_file_access WHERE timestamp IS NOT NULL AND ends_with(file_path, '/CLAUDE.md')) m
  LEFT JOIN (
    SELECT json_extract_string(c.inp, '$.file_path') AS path, c.ts
    FROM (SELECT *, row_number() OVER (PARTITION BY tool_use_id ORDER BY shipped_at, src_file, line_no, pos) AS rn
          FROM w_uses WHERE src = 'session' AND role = 'assistant') c
    LEFT JOIN w_results r ON r.src = 'session' AND r.src_file = c.src_file AND r.tool_use_id = c.tool_use_id
    WHERE c.rn = 1 AND c.tool_name IN ('Edit', 'edit', 'MultiEdit', 'Write', 'write') AND NOT coalesce(r.result_error, false)
  ) u ON u.path = m.file_path
  GROUP BY m.file_path
),
w_owned AS (
  SELECT a.tool_use_id, a.session_id, a.timestamp, arg_max(m.memory_file, length(m.folder)) AS memory_file
  FROM w_file_access a JOIN w_memory m ON a.file_path = m.folder OR starts_with(a.file_path, m.folder || '/')
  WHERE a.timestamp IS NOT NULL AND NOT ends_with(a.file_path, '/CLAUDE.md')
  GROUP BY ALL
)
SELECT m.memory_file, m.last_updated_at, count(o.tool_use_id) AS accesses_since, count(DISTINCT o.session_id) AS sessions_since,
       max(o.timestamp) AS last_used_at
FROM w_memory m
LEFT JOIN w_owned o ON o.memory_file = m.memory_file AND (m.last_updated_at IS NULL OR o.timestamp > m.last_updated_at)
GROUP BY ALL
