, w_failures AS (
  SELECT c.tool_name, c.session_id, c.ts, split_part(trim(
           CASE WHEN starts_with(m.message, '<tool_use_error>') THEN split_part(substr(m.message, 17), '</tool_use_error>', 1)
                ELSE m.message END, (SELECT ws FROM params)), chr(10), 1) AS first_line
  FROM (SELECT *, row_number() OVER (PARTITION BY tool_use_id ORDER BY shipped_at, src_file, line_no, pos) AS rn
        FROM w_uses WHERE src = 'session' AND role = 'assistant') c
  JOIN (SELECT src_file, coalesce(json_extract_string(b, '$.tool_use_id'), '') AS tool_use_id,
               arg_max(coalesce(TRY_CAST(json_extract(b, '$.is_error') AS BOOLEAN), false), line_no * 100000 + pos) AS failed,
               arg_max(CASE json_type(b, '$.content')
                 WHEN 'VARCHAR' THEN json_extract_string(b, '$.content')
                 WHEN 'ARRAY' THEN array_to_string(list_transform(list_filter(json_extract(b, '$.content[*]'),
                        lambda x: json_extract_string(x, '$.type') = 'text'), lambda x: coalesce(json_extract_string(x, '$.text'), '')), chr(10))
                 ELSE '' END, line_no * 100000 + pos) AS message
        FROM w_blocks WHERE src = 'session' AND role = 'user' AND json_extract_string(b, '$.type') = 'tool_result'
        GROUP BY ALL) m ON m.src_file = c.src_file AND m.tool_use_id = c.tool_use_id
  WHERE c.rn = 1 AND m.failed
)
SELECT tool_name,
       coalesce(array_to_string(list_transform(list_filter(
         regexp_split_to_array(first_line, '[' || (SELECT ws FROM params) || ']+'), lambda x: x <> ''),
         lambda x: CASE WHEN contains(x, '/') THEN '*' ELSE x END), ' '), '') AS kind,
       count(*) AS failures, count(DISTINCT session_id) AS sessions, min(ts) AS first_failed_at, max(ts) AS last_failed_at
FROM w_failures GROUP BY ALL
