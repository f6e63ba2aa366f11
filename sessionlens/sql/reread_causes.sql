, w_touches AS MATERIALIZED (
  SELECT u.src_file, u.line_no, u.pos, u.session_id, u.tool_use_id, json_extract_string(u.inp, '$.file_path') AS path,
         u.tool_name IN ('Read', 'read') AS is_read, coalesce(r.result_length, 0) AS characters, u.line_no * 100000 + u.pos AS place,
         [coalesce(json_extract(u.inp, '$.offset'), 'null')::VARCHAR, coalesce(json_extract(u.inp, '$.limit'), 'null')::VARCHAR] AS part,
         row_number() OVER (PARTITION BY u.tool_use_id ORDER BY u.shipped_at, u.src_file, u.line_no, u.pos) AS copy
  FROM w_uses u
  LEFT JOIN w_results r ON r.src = 'session' AND r.src_file = u.src_file AND r.tool_use_id = u.tool_use_id
  WHERE u.src = 'session' AND u.role = 'assistant'
  QUALIFY u.tool_name IN ('Read', 'read', 'Edit', 'edit', 'MultiEdit', 'Write', 'write')
          AND json_extract_string(u.inp, '$.file_path') IS NOT NULL AND NOT coalesce(r.result_error, false)
),
w_clears AS (
  SELECT file_path AS src_file, line_no * 100000 AS place FROM w_msg_rows
  WHERE src = 'session' AND role = 'user' AND NOT is_sidechain
    AND NOT coalesce(list_contains(list_transform(blocks, lambda b: json_extract_string(b, '$.type')), 'tool_result'), false)
    AND regexp_split_to_array(trim(lower(coalesce(ctext, array_to_string(list_transform(list_filter(blocks,
          lambda b: json_extract_string(b, '$.type') = 'text'), lambda b: coalesce(json_extract_string(b, '$.text'), '')), chr(10)))),
          (SELECT ws FROM params)), '[' || (SELECT ws FROM params) || ']+')[1] IN ('/clear', '/compact')
),
w_rereads AS (
  SELECT *, lag(tool_use_id) OVER w AS previous_id, lag(place) OVER w AS before, lag(part) OVER w AS part_before
  FROM w_touches WHERE is_read WINDOW w AS (PARTITION BY src_file, path ORDER BY place)
)
SELECT r.tool_use_id, r.session_id, r.path AS file_path, r.previous_id,
       CASE WHEN EXISTS (FROM w_clears c WHERE c.src_file = r.src_file AND c.place > r.before AND c.place < r.place) THEN 'cleared'
            WHEN EXISTS (FROM w_touches t WHERE t.src_file = r.src_file AND t.path = r.path AND NOT t.is_read
                                            AND t.place > r.before AND t.place < r.place) THEN 'changed'
            WHEN r.part <> r.part_before THEN 'other_part' ELSE 'avoidable' END AS cause,
       r.characters
FROM w_rereads r WHERE r.copy = 1 AND r.before IS NOT NULL
