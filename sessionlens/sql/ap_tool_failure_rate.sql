SELECT 'tool_failure_rate' AS type, 'warning' AS severity, CAST(NULL AS VARCHAR) AS session_id,
       CAST(NULL AS VARCHAR) AS file_path,
       printf('%s failed %d of %d calls (%d%%)', tool_name, errors, calls, error_pct) AS description,
       'Look at the failing calls'' inputs; give the assistant the exact paths, commands or patterns it keeps getting wrong.' AS suggestion, tool_name, calls, errors, error_pct
FROM (SELECT tool_name, count(*) AS calls, count(*) FILTER (WHERE result_error) AS errors,
             CAST(floor(100.0 * count(*) FILTER (WHERE result_error) / count(*)) AS BIGINT) AS error_pct
      FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1)
WHERE errors > 3 AND CAST(errors AS DOUBLE) / calls > 0.2
ORDER BY errors DESC, tool_name
