, roots AS (
  SELECT DISTINCT regexp_extract(file_path, '^([^/]*)', 1) AS root FROM session_lines
  UNION SELECT DISTINCT regexp_extract(file_path, '^([^/]*)', 1) FROM history_lines),
sroot AS (SELECT session_id, regexp_extract(file_path, '^([^/]*)', 1) AS root FROM w_sessions),
m AS (SELECT r.root, coalesce(sum(cache_read_tokens), 0) AS cr, coalesce(sum(input_tokens), 0) AS inp
      FROM w_messages x JOIN sroot r USING (session_id) WHERE x.timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1),
fr AS (SELECT r.root, count(*) AS reads, count(*) FILTER (WHERE repeat_count > 1) AS repeats
       FROM w_file_access x JOIN sroot r USING (session_id) WHERE access_type = 'read' AND x.timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1),
t AS (SELECT r.root, count(*) AS n, count(*) FILTER (WHERE result_error) AS e
      FROM w_tool_calls x JOIN sroot r USING (session_id) WHERE x.timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1),
p AS (SELECT root, count(*) AS n, count(*) FILTER (WHERE pattern = 'other') AS o, avg(word_count) AS a
      FROM w_prompts_labelled WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1),
h AS (SELECT root, count(*) AS n FROM (
        SELECT r.root, x.session_id, x.file_path FROM w_file_access x JOIN sroot r USING (session_id)
        WHERE access_type = 'read' AND x.timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2, 3 HAVING count(*) >= 5) GROUP BY 1),
sc AS (
  SELECT roots.root,
    least(100, CAST(trunc(
      CASE WHEN coalesce(m.cr, 0) + coalesce(m.inp, 0) = 0 THEN 100.0
           ELSE m.cr / (m.cr + m.inp) * 100 END * 0.6
      + greatest(0.0, 100 - (coalesce(fr.repeats, 0) / CASE WHEN coalesce(fr.reads, 0) = 0 THEN 1
                                                                     ELSE fr.reads END * 100) * 5) * 0.4) AS INTEGER))
      AS context,
    greatest(0, least(100, CAST(trunc(100 - (100.0 * coalesce(t.e, 0) / CASE WHEN coalesce(t.n, 0) = 0 THEN 1
                                                                              ELSE t.n END) * 3) AS INTEGER)))
      AS tools,
    greatest(0, least(100, CAST(trunc(100 - (100.0 * coalesce(p.o, 0) / CASE WHEN coalesce(p.n, 0) = 0 THEN 1
                                                                              ELSE p.n END) * 0.5
                                     - greatest(0.0, 10 - coalesce(p.a, 0.0)) * 3) AS INTEGER))) AS prompts,
    greatest(20, least(100, CAST(trunc(100 - coalesce(h.n, 0) * 1.5) AS INTEGER))) AS health
  FROM roots LEFT JOIN m USING (root) LEFT JOIN fr USING (root) LEFT JOIN t USING (root) LEFT JOIN p USING (root)
  LEFT JOIN h USING (root))
SELECT root, context, tools, prompts, health, composite,
       CASE WHEN composite >= 80 THEN 'good' WHEN composite >= 60 THEN 'fair' ELSE 'poor' END AS band
FROM (SELECT *, CAST(trunc(context * 0.30 + tools * 0.25 + prompts * 0.20 + health * 0.25) AS INTEGER) AS composite
      FROM sc)
ORDER BY root
