SELECT greatest(0, least(100, CAST(trunc(100 - (100.0 * t.e / CASE WHEN t.n = 0 THEN 1 ELSE t.n END) * 3) AS INTEGER))) AS tool_score FROM (SELECT count(*) AS n, count(*) FILTER (WHERE result_error) AS e FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) t
