SELECT 'tool_errors' AS rule, 'tools' AS category,
       CASE WHEN error_pct >= 15 THEN 'high' ELSE 'medium' END AS priority, tool_name AS subject,
       errors * 1500 AS est_tokens_saved,
       CAST(json_object('tool', tool_name, 'errors', errors, 'total', calls, 'error_pct', error_pct) AS VARCHAR) AS data,
       printf('Reduce %s failures', tool_name) AS title,
       printf('%s failed %d of %d calls (%.1f%%).', tool_name, errors, calls, error_pct) AS description,
       CASE WHEN tool_name = 'Bash' THEN 'Check commands and working directories; prefer project scripts with known flags.' WHEN tool_name = 'Edit' THEN 'Read the file before editing so the replaced text matches exactly.' WHEN tool_name = 'Write' THEN 'Confirm the target folder exists and the path is right before writing.' WHEN tool_name = 'Read' THEN 'Check that paths exist; list the folder first when unsure.' WHEN tool_name = 'Glob' THEN 'Use narrower patterns rooted at a known folder.' ELSE 'Look at the failing inputs and give the exact arguments the tool needs.' END AS action,
       CASE WHEN tool_name = 'Bash' THEN 'Run the tests with the project''s test script and show only failures.' WHEN tool_name = 'Edit' THEN 'Read the file again, then apply the edit.' WHEN tool_name = 'Write' THEN 'Create the folder if needed, then write the file.' WHEN tool_name = 'Read' THEN 'List the folder, then read the file you need.' WHEN tool_name = 'Glob' THEN 'Find the Python files under src/ only.' ELSE 'Show me why the last call failed and retry with corrected input.' END AS prompt,
       printf('About %d tokens of failed calls', errors * 1500) AS impact
FROM (SELECT tool_name, count(*) AS calls, count(*) FILTER (WHERE result_error) AS errors,
             round(100.0 * count(*) FILTER (WHERE result_error) / count(*), 1) AS error_pct
      FROM w_tool_calls WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1)
WHERE errors > 5 AND error_pct > 8
ORDER BY errors DESC, tool_name
