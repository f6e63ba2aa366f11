, w_steps AS (
  SELECT session_id, micros - lag(micros) OVER (PARTITION BY session_id ORDER BY micros, file_path, line_no) AS gap, result_id,
         CASE WHEN role = 'assistant' THEN 'model' WHEN role = 'user' AND result_id IS NOT NULL THEN 'tool'
              WHEN role = 'user' AND NOT is_sidechain THEN 'person' ELSE 'other' END AS activity
  FROM (
    SELECT stem AS session_id, epoch_us(ts) AS micros, file_path, line_no, role, is_sidechain,
           list_transform(list_filter(blocks, lambda b: json_extract_string(b, '$.type') = 'tool_result'),
                          lambda b: coalesce(json_extract_string(b, '$.tool_use_id'), ''))[1] AS result_id,
           row_number() OVER (PARTITION BY msg_uuid ORDER BY shipped_at, file_path, line_no) AS copy
    FROM w_msg_rows WHERE src = 'session')
  WHERE copy = 1 AND micros IS NOT NULL
)
SELECT s.session_id, s.activity, c.tool_name, count(*) AS steps, sum(s.gap) / 1e6 AS seconds
FROM w_steps s LEFT JOIN w_tool_calls c ON s.activity = 'tool' AND c.tool_use_id = s.result_id
WHERE s.gap IS NOT NULL GROUP BY ALL
