, used AS (
  SELECT split_part(file_path, '/', 3) AS project_path, split_part(file_path, '/', 1) AS root, model, src,
         input_tokens, output_tokens, cache_read_tokens, cache_create_tokens
  FROM (SELECT *, row_number() OVER (
          PARTITION BY CASE WHEN src = 'subagent' AND uuid IS NULL THEN file_path || ':' || line_no ELSE msg_uuid END
          ORDER BY src = 'subagent', shipped_at, file_path, line_no) AS copy
        FROM w_msg_rows)
  WHERE copy = 1 AND ts >= (SELECT as_of_ts FROM w_bound) - INTERVAL 30 DAY)
SELECT project_path, root, model,
       coalesce(sum(input_tokens), 0) AS input_tokens, coalesce(sum(output_tokens), 0) AS output_tokens,
       coalesce(sum(cache_read_tokens), 0) AS cache_read_tokens, coalesce(sum(cache_create_tokens), 0) AS cache_create_tokens,
       coalesce(sum(input_tokens + output_tokens) FILTER (WHERE src = 'subagent'), 0) AS subagent_tokens
FROM used GROUP BY ROLLUP (project_path, root, model)
