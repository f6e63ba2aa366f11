SELECT least(100, CAST(trunc(
         CASE WHEN m.cr + m.inp = 0 THEN 100.0 ELSE m.cr / (m.cr + m.inp) * 100 END * 0.6
         + greatest(0.0, 100 - (r.repeats / CASE WHEN r.reads = 0 THEN 1 ELSE r.reads END * 100) * 5) * 0.4) AS INTEGER)) AS context_score
FROM (SELECT coalesce(sum(cache_read_tokens), 0) AS cr, coalesce(sum(input_tokens), 0) AS inp
       FROM w_messages WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) m,
      (SELECT count(*) AS reads, count(*) FILTER (WHERE repeat_count > 1) AS repeats
       FROM w_file_access WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) r
