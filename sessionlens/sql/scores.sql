SELECT context, tools, prompts, health, composite,
       CASE WHEN composite >= 80 THEN 'good' WHEN composite >= 60 THEN 'fair' ELSE 'poor' END AS band
FROM (SELECT *, CAST(trunc(context * 0.30 + tools * 0.25 + prompts * 0.20 + health * 0.25) AS INTEGER) AS composite
      FROM (SELECT least(100, CAST(trunc(
         CASE WHEN m.cr + m.inp = 0 THEN 100.0 ELSE m.cr / (m.cr + m.inp) * 100 END * 0.6
         + greatest(0.0, 100 - (r.repeats / CASE WHEN r.reads = 0 THEN 1 ELSE r.reads END * 100) * 5) * 0.4) AS INTEGER)) AS context, greatest(0, least(100, CAST(trunc(100 - (100.0 * t.e / CASE WHEN t.n = 0 THEN 1 ELSE t.n END) * 3) AS INTEGER))) AS tools, greatest(0, least(100, CAST(trunc(100 - (100.0 * p.o / CASE WHEN p.n = 0 THEN 1 ELSE p.n END) * 0.5
                                       - greatest(0.0, 10 - p.a) * 3) AS INTEGER))) AS prompts, greatest(20, least(100, CAST(trunc(100 - h.n * 1.5) AS INTEGER))) AS health
            FROM (SELECT coalesce(sum(cache_read_tokens), 0) AS cr, coalesce(sum(input_tokens), 0) AS inp
       FROM w_messages WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) m,
      (SELECT count(*) AS reads, count(*) FILTER (WHERE repeat_count > 1) AS repeats
       FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) r, (SELECT count(*) AS n, count(*) FILTER (WHERE result_error) AS e FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) t, (SELECT count(*) AS n, count(*) FILTER (WHERE pattern = 'other') AS o, coalesce(avg(word_count), 0.0) AS a
       FROM w_prompts_labelled WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) p, (SELECT count(*) AS n FROM (SELECT session_id, file_path FROM w_file_access
       WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY session_id, file_path HAVING count(*) >= 5)) h))
