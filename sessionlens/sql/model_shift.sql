SELECT label, current, previous,
       CASE WHEN previous = 0 THEN NULL ELSE (current - previous) / previous * 100 END AS change_pct,
       previous = 0 AS is_new
FROM (
  SELECT regexp_replace(replace(model, 'claude-', ''), '-\d{8}$', '') AS label,
         count(*) FILTER (WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND timestamp < (SELECT as_of_ts FROM w_bound)) AS current,
         count(*) FILTER (WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 14 DAY AND timestamp < (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) AS previous
  FROM w_messages WHERE model <> '' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 14 DAY AND timestamp < (SELECT as_of_ts FROM w_bound)
  GROUP BY 1)
ORDER BY current DESC, label
