, documents AS (
  SELECT regexp_extract(file_path, '^(.*)/stats-cache\.json$', 1) AS root,
         bool_or(coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false)) AS valid,
         (SELECT max(date) FROM w_daily_stats d WHERE d.root = regexp_extract(f.file_path, '^(.*)/stats-cache\.json$', 1)) AS last_day
  FROM stats_files f GROUP BY ALL),
spoken AS (
  SELECT split_part(file_path, '/', 1) AS root, CAST(ts AS DATE) AS day, count(*) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_uuid ORDER BY shipped_at, file_path, line_no) AS copy
        FROM w_msg_rows WHERE src = 'session')
  WHERE copy = 1 AND role IN ('user', 'assistant') GROUP BY ALL),
called AS (
  SELECT split_part(src_file, '/', 1) AS root, CAST(ts AS DATE) AS day, count(*) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY tool_use_id ORDER BY shipped_at, src_file, line_no, pos) AS copy
        FROM w_uses_named WHERE src = 'session' AND role = 'assistant')
  WHERE copy = 1 GROUP BY ALL),
days AS (
  SELECT root, date AS day FROM w_daily_stats WHERE date IS NOT NULL
  UNION SELECT root, day FROM spoken WHERE day IS NOT NULL
  UNION SELECT root, day FROM called WHERE day IS NOT NULL)
SELECT coalesce(days.root, documents.root) AS root, days.day,
       s.message_count AS stats_messages, coalesce(spoken.n, 0) AS transcript_messages,
       s.tool_call_count AS stats_tool_calls, coalesce(called.n, 0) AS transcript_tool_calls,
       CASE WHEN documents.root IS NULL THEN 'missing' WHEN NOT valid THEN 'broken'
            WHEN last_day IS NULL OR days.day > last_day THEN 'stale'
            WHEN s.message_count IS DISTINCT FROM coalesce(spoken.n, 0)
              OR s.tool_call_count IS DISTINCT FROM coalesce(called.n, 0) THEN 'differs'
            ELSE 'equal' END AS state
FROM days FULL JOIN documents ON days.root = documents.root
LEFT JOIN w_daily_stats s ON s.root = days.root AND s.date = days.day
LEFT JOIN spoken ON spoken.root = days.root AND spoken.day = days.day
LEFT JOIN called ON called.root = days.root AND called.day = days.day
