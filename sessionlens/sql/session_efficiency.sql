SELECT s.session_id, s.project_name, s.user_message_count AS turns, s.compaction_count, s.duration_seconds,
       coalesce(c.calls, 0) AS tool_calls, coalesce(c.failed, 0) AS failed_tool_calls,
       coalesce(f.dups, 0) AS duplicate_reads, coalesce(m.i, 0) AS total_input_tokens,
       coalesce(m.o, 0) AS total_output_tokens, coalesce(m.cr, 0) AS total_cache_reads
FROM w_sessions s
LEFT JOIN (SELECT session_id, count(DISTINCT tool_use_id) AS calls,
                  count(DISTINCT tool_use_id) FILTER (WHERE result_error) AS failed
           FROM w_tool_calls GROUP BY session_id) c ON c.session_id = s.session_id
LEFT JOIN (SELECT session_id, count(*) FILTER (WHERE repeat_count > 1) AS dups FROM w_file_access GROUP BY session_id) f
  ON f.session_id = s.session_id
LEFT JOIN (SELECT session_id, sum(input_tokens) AS i, sum(output_tokens) AS o, sum(cache_read_tokens) AS cr
           FROM w_messages GROUP BY session_id) m ON m.session_id = s.session_id
ORDER BY s.session_id
