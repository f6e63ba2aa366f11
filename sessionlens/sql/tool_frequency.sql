SELECT tool_name, count(*) AS count, count(*) FILTER (WHERE result_error) AS errors,
       round(100.0 * count(*) FILTER (WHERE result_error) / count(*), 1) AS error_rate
FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY tool_name ORDER BY count DESC, tool_name
