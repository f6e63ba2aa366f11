, r0 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 0 AS rule_rank, row_number() OVER (ORDER BY CAST(json_extract(data, '$.reads_per_session') AS DOUBLE) DESC, subject) AS rk
  FROM (
    SELECT 'memory_file' AS rule, 'context' AS category,
           CASE WHEN reads_per_session >= 4 THEN 'high' ELSE 'medium' END AS priority, file_path AS subject,
           total_reads * 500 AS est_tokens_saved,
           CAST(json_object('file_path', file_path, 'sessions', sessions, 'reads', total_reads,
                            'reads_per_session', reads_per_session) AS VARCHAR) AS data,
           printf('Add %s to the project memory file', file_path) AS title,
           printf('%s was read %d times across %d sessions (%.1f per session).', file_path, total_reads, sessions,
                  reads_per_session) AS description,
           'Summarise what the file defines in the project memory file so sessions start with it.' AS action,
           printf('Summarise the key facts of %s in a few lines for the project memory file.', file_path) AS prompt,
           printf('About %d tokens of repeated reads', total_reads * 500) AS impact
    FROM (
      SELECT * FROM (
        SELECT file_path, count(DISTINCT session_id) AS sessions, count(*) AS total_reads,
               round(count(*) / count(DISTINCT session_id), 1) AS reads_per_session
        FROM w_file_access
        WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND NOT suffix(file_path, 'CLAUDE.md') AND NOT contains(file_path, '.claude/')
        GROUP BY file_path)
      WHERE sessions >= 3 AND reads_per_session > 2
      ORDER BY reads_per_session DESC, file_path LIMIT 10)
    ORDER BY reads_per_session DESC, file_path)),
r1 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 1 AS rule_rank, row_number() OVER (ORDER BY est_tokens_saved DESC, subject) AS rk
  FROM (
    SELECT 'reduce_rereads' AS rule, 'context' AS category,
           CASE WHEN reads >= 8 THEN 'high' ELSE 'medium' END AS priority, file_path || ' ' || session_id AS subject,
           (reads - 1) * 800 AS est_tokens_saved,
           CAST(json_object('file_path', file_path, 'session_id', left(session_id, 8), 'reads_in_session', reads)
                AS VARCHAR) AS data,
           printf('Stop re-reading %s', file_path) AS title,
           printf('%s was read %d times in session %s.', file_path, reads, left(session_id, 8)) AS description,
           'Ask for the relevant section once and refer back to it instead of reading the whole file again.'
             AS action,
           printf('Read %s once and keep the parts you need in mind for the rest of the task.', file_path) AS prompt,
           printf('About %d tokens', (reads - 1) * 800) AS impact
    FROM (SELECT file_path, session_id, count(*) AS reads FROM w_file_access
          WHERE access_type = 'read' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY GROUP BY 1, 2 HAVING count(*) >= 5
          ORDER BY reads DESC, file_path, session_id LIMIT 10)
    ORDER BY reads DESC, file_path, session_id)),
r2 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 2 AS rule_rank, row_number() OVER (ORDER BY CAST(json_extract(data, '$.turns') AS BIGINT) DESC, subject) AS rk
  FROM (
    SELECT 'session_hygiene' AS rule, 'session' AS category,
           CASE WHEN turns > 100 OR hours > 10 THEN 'high' ELSE 'medium' END AS priority, session_id AS subject,
           CAST(NULL AS BIGINT) AS est_tokens_saved,
           CAST(json_object('session_id', left(session_id, 8), 'project', project, 'turns', turns,
                            'hours', round(hours, 1)) AS VARCHAR) AS data,
           printf('Split session %s', left(session_id, 8)) AS title,
           printf('Session %s in %s ran %d turns over %.1f hours.', left(session_id, 8), project, turns, hours)
             AS description,
           'Start a new session per task and carry over a short summary instead of the whole history.' AS action,
           'Summarise where we are in five bullet points so I can continue in a fresh session.' AS prompt,
           'Smaller context per turn' AS impact
    FROM (SELECT session_id, user_message_count AS turns, duration_seconds / 3600.0 AS hours,
                 CASE WHEN coalesce(project_name, '') = '' THEN 'unknown' ELSE project_name END AS project
          FROM w_sessions
          WHERE first_message_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND (user_message_count > 40 OR duration_seconds > 10800)
          ORDER BY user_message_count DESC, session_id LIMIT 10)
    ORDER BY turns DESC, session_id)),
r3 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 3 AS rule_rank, row_number() OVER (ORDER BY CAST(json_extract(data, '$.errors') AS BIGINT) DESC, split_part(subject, ' ', -1), subject) AS rk
  FROM (
    SELECT 'edit_retry' AS rule, 'session' AS category, 'medium' AS priority,
           file_path || ' ' || session_id AS subject, errors * 2000 AS est_tokens_saved,
           CAST(json_object('file_path', file_path, 'session_id', left(session_id, 8), 'errors', errors,
                            'attempts', attempts) AS VARCHAR) AS data,
           printf('Read %s before editing it', file_path) AS title,
           printf('%d of %d edits of %s failed in session %s.', errors, attempts, file_path, left(session_id, 8))
             AS description,
           'Re-read the file right before an edit so the replaced text matches exactly.' AS action,
           printf('Read %s again, then make the edit.', file_path) AS prompt,
           printf('About %d tokens of failed edits', errors * 2000) AS impact
    FROM (SELECT session_id, file_path, count(*) AS attempts, count(*) FILTER (WHERE result_error) AS errors
          FROM w_tool_calls WHERE tool_name IN ('Edit', 'edit') AND file_path IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
          GROUP BY 1, 2 HAVING count(*) FILTER (WHERE result_error) >= 2
          ORDER BY errors DESC, session_id, file_path LIMIT 10)
    ORDER BY errors DESC, session_id, file_path)),
r4 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 4 AS rule_rank, row_number() OVER (ORDER BY subject) AS rk
  FROM (
    SELECT 'model_downgrade' AS rule, 'model' AS category, 'high' AS priority,
           agent_type || ' ' || model AS subject, total_tokens * 3 // 4 AS est_tokens_saved,
           CAST(json_object('agent_type', agent_type, 'launches', launches, 'avg_msgs', round(avg_msgs, 1),
                            'total_tokens', total_tokens) AS VARCHAR) AS data,
           printf('Use a smaller model for %s subagents', agent_type) AS title,
           printf('%d %s launches on %s averaged %.1f messages.', launches, agent_type, model, avg_msgs) AS description,
           'Set a smaller model for this agent type; short tasks rarely need the largest one.' AS action,
           printf('Run the %s agent on a smaller model.', agent_type) AS prompt,
           printf('About %d tokens on the largest model', total_tokens * 3 // 4) AS impact
    FROM (SELECT coalesce(agent_type, 'unknown') AS agent_type, model, count(*) AS launches,
                 avg(message_count) AS avg_msgs, sum(total_tokens) AS total_tokens, avg(total_tokens) AS avg_tokens
          FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'opus') AND message_count < 10 GROUP BY 1, 2)
    WHERE launches >= 2
    ORDER BY subject)),
r5 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 5 AS rule_rank, row_number() OVER (ORDER BY subject) AS rk
  FROM (
    SELECT 'model_upgrade' AS rule, 'model' AS category, 'low' AS priority,
           agent_type || ' ' || model AS subject, CAST(NULL AS BIGINT) AS est_tokens_saved,
           CAST(json_object('agent_type', agent_type, 'launches', launches, 'avg_msgs', round(avg_msgs, 1),
                            'avg_tokens_per_launch', CAST(round_even(avg_tokens, 0) AS BIGINT)) AS VARCHAR) AS data,
           printf('Try a larger model for %s subagents', agent_type) AS title,
           printf('%d %s launches on %s averaged %.1f messages and %.0f tokens.', launches, agent_type, model, avg_msgs,
                  avg_tokens) AS description,
           'Long runs on the smallest model may finish sooner, and cheaper overall, on a stronger one.' AS action,
           printf('Run the %s agent on a larger model and compare.', agent_type) AS prompt,
           'Fewer turns per task' AS impact
    FROM (SELECT coalesce(agent_type, 'unknown') AS agent_type, model, count(*) AS launches,
                 avg(message_count) AS avg_msgs, sum(total_tokens) AS total_tokens, avg(total_tokens) AS avg_tokens
          FROM w_subagents WHERE started_at >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY AND contains(model, 'haiku') AND message_count > 30 GROUP BY 1, 2)
    WHERE launches >= 3 AND avg_tokens > 5000
    ORDER BY subject)),
r6 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 6 AS rule_rank, row_number() OVER (ORDER BY subject) AS rk
  FROM (
    SELECT 'action_verbs' AS rule, 'prompt' AS category,
           CASE WHEN other_pct > 75 THEN 'high' ELSE 'medium' END AS priority, CAST(NULL AS VARCHAR) AS subject,
           CAST(NULL AS BIGINT) AS est_tokens_saved,
           CAST(json_object('other_pct', round(other_pct, 1), 'total_prompts', n, 'avg_words', round(avg_words, 1))
                AS VARCHAR) AS data,
           'Start prompts with an action verb' AS title,
           printf('%.1f%% of %d prompts matched no intent.', other_pct, n) AS description,
           'Open with what you want done (fix, add, explain, refactor) and the target.' AS action,
           'Fix the failing test in parser_test.py by handling empty input.' AS prompt,
           'Fewer clarifying turns' AS impact
    FROM (SELECT *, 100.0 * other / CASE WHEN n = 0 THEN 1 ELSE n END AS other_pct FROM (SELECT count(*) AS n, count(*) FILTER (WHERE pattern = 'other') AS other,
                  count(*) FILTER (WHERE word_count < 5 AND pattern <> 'continue') AS very_short,
                  avg(word_count) AS avg_words
           FROM w_prompts_labelled WHERE pattern IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY))
    WHERE other_pct > 60)),
r7 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 7 AS rule_rank, row_number() OVER (ORDER BY subject) AS rk
  FROM (
    SELECT 'short_prompts' AS rule, 'prompt' AS category, 'medium' AS priority, CAST(NULL AS VARCHAR) AS subject,
           CAST(NULL AS BIGINT) AS est_tokens_saved,
           CAST(json_object('very_short_count', very_short, 'total_prompts', n) AS VARCHAR) AS data,
           'Give fuller prompts' AS title,
           printf('%d of %d prompts had fewer than five words.', very_short, n) AS description,
           'Say what, where and how you will check it; one more sentence saves a round trip.' AS action,
           'Add input validation to the signup form and show errors inline.' AS prompt,
           'Fewer follow-up turns' AS impact
    FROM (SELECT count(*) AS n, count(*) FILTER (WHERE pattern = 'other') AS other,
                  count(*) FILTER (WHERE word_count < 5 AND pattern <> 'continue') AS very_short,
                  avg(word_count) AS avg_words
           FROM w_prompts_labelled WHERE pattern IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) WHERE very_short > 10)),
r8 AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact, 8 AS rule_rank, row_number() OVER (ORDER BY est_tokens_saved DESC, subject) AS rk
  FROM (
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
    ORDER BY errors DESC, tool_name)),
all_recs AS (
  SELECT rule, category, priority, subject, est_tokens_saved, data, title, description, action, prompt, impact,
         row_number() OVER (ORDER BY CASE priority WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END, rule_rank, rk)
           AS position
  FROM (SELECT * FROM r0
  UNION ALL SELECT * FROM r1
  UNION ALL SELECT * FROM r2
  UNION ALL SELECT * FROM r3
  UNION ALL SELECT * FROM r4
  UNION ALL SELECT * FROM r5
  UNION ALL SELECT * FROM r6
  UNION ALL SELECT * FROM r7
  UNION ALL SELECT * FROM r8))
SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'high') AS high,
       count(*) FILTER (WHERE priority = 'medium') AS medium, count(*) FILTER (WHERE priority = 'low') AS low
FROM all_recs
