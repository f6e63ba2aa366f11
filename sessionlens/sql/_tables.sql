-- The seven warehouse tables restated in DuckDB SQL over the captured tables
-- (session_lines, subagent_lines, history_lines, stats_files, log_files).
-- Shared by every restating query in this folder; each of them continues this
-- WITH list with a final SELECT. The reporting window ends at DATE '2026-12-01'.
WITH
params AS (
  SELECT DATE '2026-12-01' AS as_of,
         -- Unicode white space (the characters Python's str.isspace accepts)
         chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
           || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194)
           || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201)
           || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS ws
),
-- one row per (file_path, line_no), trimmed, with the reason a line is skipped
w_lines AS MATERIALIZED (
  SELECT src, file_path, line_no, shipped_at, t,
         CASE WHEN t = '' THEN 'blank'
              WHEN src <> 'history' AND length(t) > 1000000 THEN 'oversized'
              WHEN NOT coalesce(json_valid(t), false) THEN 'malformed'
              WHEN json_type(t) = 'OBJECT' AND len(json_keys(t)) <> len(list_distinct(json_keys(t))) THEN 'malformed'
              WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
              ELSE 'ok' END AS status,
         length(line) AS raw_length
  FROM (
    SELECT src, file_path, line_no, min(shipped_at) AS shipped_at, any_value(line) AS line,
           trim(any_value(line), (SELECT ws FROM params)) AS t
    FROM (SELECT 'session' AS src, * FROM session_lines
          UNION ALL SELECT 'subagent', * FROM subagent_lines
          UNION ALL SELECT 'history', * FROM history_lines)
    GROUP BY src, file_path, line_no)
),
w_recs AS MATERIALIZED (
  SELECT src, file_path, line_no, shipped_at,
         regexp_extract(file_path, '([^/]*)\.jsonl$', 1) AS stem,
         regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS parent,
         json_extract_string(t, '$.type') AS rec_type,
         TRY_CAST(nullif(regexp_extract(json_extract_string(t, '$.timestamp'),
              '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)(?:Z|[+-]\d{2}:?\d{2})?$', 1), '')
              AS TIMESTAMP) AS ts,
         CASE WHEN json_type(t, '$.summary') IS NULL THEN '' ELSE json_extract_string(t, '$.summary') END AS summary,
         coalesce(nullif(json_extract_string(t, '$.agentId'), ''), nullif(json_extract_string(t, '$.agent_id'), ''))
           AS agent_id,
         json_extract_string(t, '$.uuid') AS uuid,
         json_extract_string(t, '$.parentUuid') AS parent_uuid,
         coalesce(TRY_CAST(json_extract(t, '$.isSidechain') AS BOOLEAN), false) AS is_sidechain,
         json_extract_string(t, '$.cwd') AS cwd,
         CASE WHEN json_type(t, '$.message') IS NULL THEN 'absent'
              WHEN json_type(t, '$.message') = 'OBJECT' THEN 'object' ELSE 'other' END AS msg_kind,
         coalesce(json_extract_string(t, '$.message.role'), '') AS role,
         coalesce(json_extract_string(t, '$.message.model'), '') AS model,
         coalesce(TRY_CAST(json_extract_string(t, '$.message.usage.input_tokens') AS BIGINT), 0) AS input_tokens,
         coalesce(TRY_CAST(json_extract_string(t, '$.message.usage.output_tokens') AS BIGINT), 0) AS output_tokens,
         coalesce(TRY_CAST(json_extract_string(t, '$.message.usage.cache_read_input_tokens') AS BIGINT), 0)
           AS cache_read_tokens,
         coalesce(TRY_CAST(json_extract_string(t, '$.message.usage.cache_creation_input_tokens') AS BIGINT), 0)
           AS cache_create_tokens,
         CASE WHEN json_type(t, '$.message.content') = 'ARRAY' THEN json_extract(t, '$.message.content[*]') END
           AS blocks,
         CASE WHEN json_type(t, '$.message.content') = 'VARCHAR' THEN json_extract_string(t, '$.message.content') END
           AS ctext
  FROM w_lines WHERE status = 'ok' AND src <> 'history'
),
w_msg_rows AS MATERIALIZED (
  SELECT *,
         CASE WHEN blocks IS NOT NULL THEN left(array_to_string(list_filter(list_transform(blocks, lambda b:
                CASE WHEN json_extract_string(b, '$.type') = 'text'
                       THEN left(coalesce(json_extract_string(b, '$.text'), ''), 500)
                     WHEN json_extract_string(b, '$.type') = 'tool_result'
                       THEN CASE WHEN json_type(b, '$.content') IS NULL THEN ''
                                 WHEN json_type(b, '$.content') = 'VARCHAR'
                                   THEN left(json_extract_string(b, '$.content'), 200) END
                     WHEN json_type(b) = 'VARCHAR' THEN left(json_extract_string(b, '$'), 500) END),
                lambda x: x IS NOT NULL), chr(10)), 2000)
              WHEN ctext IS NOT NULL THEN left(ctext, 2000) ELSE '' END AS text,
         coalesce(uuid, stem || '-' || CAST(line_no AS VARCHAR)) AS msg_uuid
  FROM w_recs
  WHERE coalesce(rec_type, '') NOT IN ('summary', 'progress') AND msg_kind IN ('object', 'absent')
),
w_blocks AS MATERIALIZED (
  SELECT m.src, m.file_path AS src_file, m.line_no, m.shipped_at, m.stem AS session_id, m.msg_uuid, m.agent_id,
         m.ts, m.role, u.b, u.pos
  FROM w_msg_rows m,
       LATERAL (SELECT unnest(m.blocks) AS b, unnest(range(len(m.blocks))) AS pos) u
  WHERE m.blocks IS NOT NULL
),
w_uses AS (
  SELECT src, src_file, line_no, shipped_at, session_id, msg_uuid, agent_id, ts, pos,
         coalesce(json_extract_string(b, '$.id'), '') AS tool_use_id,
         coalesce(json_extract_string(b, '$.name'), '') AS tool_name,
         json_extract(b, '$.input') AS inp,
         role
  FROM w_blocks WHERE json_extract_string(b, '$.type') = 'tool_use'
),
w_uses_named AS MATERIALIZED (
  SELECT *,
    left(CASE
      WHEN tool_name IN ('Read', 'read', 'Write', 'write') THEN coalesce(json_extract_string(inp, '$.file_path'), '')
      WHEN tool_name IN ('Edit', 'edit') THEN coalesce(json_extract_string(inp, '$.file_path'), '') || ' | '
           || left(coalesce(json_extract_string(inp, '$.old_string'), ''), 50) || '...'
      WHEN tool_name IN ('Bash', 'bash') THEN left(coalesce(json_extract_string(inp, '$.command'), ''), 200)
      WHEN tool_name IN ('Grep', 'grep') THEN coalesce(json_extract_string(inp, '$.pattern'), '') || ' in '
           || CASE WHEN inp IS NULL OR json_type(inp, '$.path') IS NULL THEN '.'
                   ELSE coalesce(json_extract_string(inp, '$.path'), '') END
      WHEN tool_name IN ('Glob', 'glob') THEN coalesce(json_extract_string(inp, '$.pattern'), '')
      WHEN tool_name = 'Task' THEN left(coalesce(json_extract_string(inp, '$.subagent_type'), '') || ':'
           || coalesce(json_extract_string(inp, '$.description'), ''), 200)
      WHEN tool_name = 'WebSearch' THEN coalesce(json_extract_string(inp, '$.query'), '')
      WHEN tool_name = 'WebFetch' THEN left(coalesce(json_extract_string(inp, '$.url'), ''), 200)
      ELSE left(CASE WHEN inp IS NULL THEN '{}'
                     WHEN json_type(inp) = 'OBJECT' THEN '{' || coalesce(array_to_string(list_transform(
                         list_sort(json_keys(inp)),
                         lambda k: to_json(k)::VARCHAR || ':' || json_extract(inp, '$."' || k || '"')::VARCHAR), ','), '')
                         || '}'
                     ELSE inp::VARCHAR END, 200) END, 500) AS input_summary,
    CASE WHEN tool_name IN ('Read', 'read', 'Edit', 'edit', 'Write', 'write')
           THEN json_extract_string(inp, '$.file_path')
         WHEN tool_name IN ('Grep', 'grep') THEN json_extract_string(inp, '$.path') END AS file_path
  FROM w_uses
),
w_results AS MATERIALIZED (
  SELECT src, src_file, tool_use_id, is_error AS result_error, result_length
  FROM (
    SELECT src, src_file, line_no, pos,
           coalesce(json_extract_string(b, '$.tool_use_id'), '') AS tool_use_id,
           coalesce(TRY_CAST(json_extract(b, '$.is_error') AS BOOLEAN), false) AS is_error,
           CASE WHEN json_type(b, '$.content') = 'VARCHAR' THEN length(json_extract_string(b, '$.content'))
                ELSE 0 END AS result_length,
           row_number() OVER (PARTITION BY src, src_file, coalesce(json_extract_string(b, '$.tool_use_id'), '')
                              ORDER BY line_no DESC, pos DESC) AS rn
    FROM w_blocks WHERE role = 'user' AND json_extract_string(b, '$.type') = 'tool_result')
  WHERE rn = 1
),
w_tool_calls AS MATERIALIZED (
  SELECT c.tool_use_id, c.session_id, c.msg_uuid AS message_uuid, c.agent_id, c.tool_name, c.input_summary,
         c.ts AS timestamp, coalesce(r.result_error, false) AS result_error,
         coalesce(r.result_length, 0) AS result_length, c.file_path, CAST(NULL AS BIGINT) AS duration_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY tool_use_id ORDER BY shipped_at, src_file, line_no, pos) AS rn
        FROM w_uses_named WHERE src = 'session' AND role = 'assistant') c
  LEFT JOIN w_results r ON r.src = 'session' AND r.src_file = c.src_file AND r.tool_use_id = c.tool_use_id
  WHERE c.rn = 1
),
w_messages AS MATERIALIZED (
  SELECT msg_uuid AS uuid, stem AS session_id, parent_uuid, coalesce(nullif(rec_type, ''), role) AS type, role, model,
         agent_id, is_sidechain, ts AS timestamp, input_tokens, output_tokens, cache_read_tokens,
         cache_create_tokens, nullif(text, '') AS content_text, length(text) AS content_length,
         turn_number, cwd
  FROM (
    SELECT *,
           sum(CASE WHEN role = 'user' AND NOT is_sidechain THEN 1 ELSE 0 END)
             OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS turn_number,
           row_number() OVER (PARTITION BY msg_uuid ORDER BY shipped_at, file_path, line_no) AS first_copy
    FROM w_msg_rows WHERE src = 'session')
  WHERE first_copy = 1
),
w_session_times AS (
  SELECT file_path, ts FROM w_recs WHERE src = 'session' AND ts IS NOT NULL
  UNION ALL
  SELECT file_path,
         TRY_CAST(nullif(regexp_extract(split_part(substr(t, position('"timestamp":"' IN t) + 13, 27), '"', 1),
              '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)(?:Z|[+-]\d{2}:?\d{2})?$', 1), '')
              AS TIMESTAMP)
  FROM w_lines WHERE src = 'session' AND status = 'oversized' AND position('"timestamp":"' IN t) > 1
),
w_session_summary AS (
  SELECT file_path, arg_max(summary, line_no) AS summary FROM (
    SELECT file_path, line_no, summary FROM w_recs
    WHERE src = 'session' AND rec_type = 'summary' AND summary IS NOT NULL
    UNION ALL
    SELECT file_path, line_no, '(large message)' FROM w_lines
    WHERE src = 'session' AND status = 'oversized' AND position('"type":"summary"' IN left(t, 200)) > 0)
  GROUP BY file_path
),
w_session_models AS (
  SELECT file_path, list_sort(list(model)) AS models_used,
         arg_max(model, n * 1000000000 - first_line) AS primary_model
  FROM (SELECT file_path, model, count(*) AS n, min(line_no) AS first_line
        FROM w_msg_rows WHERE src = 'session' AND model <> '' GROUP BY file_path, model)
  GROUP BY file_path
),
w_sessions AS MATERIALIZED (
  SELECT b.stem AS session_id, b.parent AS project_path,
         CASE WHEN len(string_split(regexp_replace(b.parent, '^-+|-+$', '', 'g'), '-')) = 2
                   AND string_split(regexp_replace(b.parent, '^-+|-+$', '', 'g'), '-')[1] IN ('Users', 'home')
              THEN '~' ELSE string_split(regexp_replace(b.parent, '^-+|-+$', '', 'g'), '-')[-1] END AS project_name,
         b.first_message_at, b.last_message_at,
         epoch_us(b.last_message_at - b.first_message_at) / 1e6 AS duration_seconds,
         coalesce(m.user_n, 0) + coalesce(m.asst_n, 0) AS message_count,
         coalesce(m.user_n, 0) AS user_message_count, coalesce(m.asst_n, 0) AS assistant_msg_count,
         coalesce(u.calls, 0) AS tool_call_count, coalesce(e.errors, 0) AS tool_error_count,
         0 AS compaction_count, coalesce(md.models_used, []) AS models_used, md.primary_model,
         coalesce(m.i, 0) AS total_input_tokens, coalesce(m.o, 0) AS total_output_tokens,
         coalesce(m.cr, 0) AS total_cache_read, coalesce(m.cc, 0) AS total_cache_create,
         coalesce(a.agents, 0) AS subagent_count, s.summary, b.file_path
  FROM (SELECT t.file_path, min(t.ts) AS first_message_at, max(t.ts) AS last_message_at,
               any_value(regexp_extract(t.file_path, '([^/]*)\.jsonl$', 1)) AS stem,
               any_value(regexp_extract(t.file_path, '([^/]*)/[^/]*$', 1)) AS parent
        FROM w_session_times t GROUP BY t.file_path) b
  LEFT JOIN (SELECT file_path, count(*) FILTER (WHERE role = 'user') AS user_n,
                    count(*) FILTER (WHERE role = 'assistant') AS asst_n,
                    sum(input_tokens) AS i, sum(output_tokens) AS o, sum(cache_read_tokens) AS cr,
                    sum(cache_create_tokens) AS cc
             FROM w_msg_rows WHERE src = 'session' GROUP BY file_path) m ON m.file_path = b.file_path
  LEFT JOIN (SELECT src_file, count(*) AS calls FROM w_uses WHERE src = 'session' AND role = 'assistant'
             GROUP BY src_file) u ON u.src_file = b.file_path
  LEFT JOIN (SELECT src_file, count(*) FILTER (WHERE result_error) AS errors FROM w_results WHERE src = 'session'
             GROUP BY src_file) e ON e.src_file = b.file_path
  LEFT JOIN (SELECT file_path, count(DISTINCT agent_id) AS agents FROM w_recs
             WHERE src = 'session' AND coalesce(rec_type, '') NOT IN ('summary', 'progress') AND agent_id IS NOT NULL
             GROUP BY file_path) a ON a.file_path = b.file_path
  LEFT JOIN w_session_models md ON md.file_path = b.file_path
  LEFT JOIN w_session_summary s ON s.file_path = b.file_path
),
w_sub_base AS (
  SELECT file_path,
         replace(regexp_extract(file_path, '([^/]*)\.jsonl$', 1), 'agent-', '') AS agent_id,
         regexp_extract(file_path, '([^/]*)/subagents/[^/]*$', 1) AS session_id,
         count(*) FILTER (WHERE msg_kind IN ('object', 'absent') AND role IN ('user', 'assistant')) AS message_count,
         sum(CASE WHEN msg_kind IN ('object', 'absent') AND blocks IS NOT NULL
                  THEN len(list_filter(blocks, lambda b: json_extract_string(b, '$.type') = 'tool_use')) ELSE 0 END)
           AS tool_call_count,
         sum(CASE WHEN msg_kind IN ('object', 'absent') THEN input_tokens + output_tokens ELSE 0 END) AS total_tokens,
         arg_min(model, line_no) FILTER (WHERE msg_kind IN ('object', 'absent') AND model <> '') AS model,
         min(ts) AS started_at, max(ts) AS ended_at
  FROM w_recs WHERE src = 'subagent' GROUP BY file_path
),
w_sub_prompt AS (
  SELECT file_path, arg_min(left(text, 500), line_no) AS prompt_summary
  FROM w_msg_rows WHERE src = 'subagent' AND role = 'user' AND text <> '' GROUP BY file_path
),
w_task_calls AS (
  SELECT session_id, timestamp, tool_use_id,
         CASE WHEN position(':' IN input_summary) > 0
              THEN nullif(split_part(input_summary, ':', 1), '') END AS call_type
  FROM w_tool_calls WHERE tool_name = 'Task' AND timestamp IS NOT NULL
),
w_subagents AS MATERIALIZED (
  SELECT s.agent_id, s.session_id,
         (SELECT call_type FROM w_task_calls c
          WHERE c.session_id = s.session_id AND c.call_type IS NOT NULL
            AND abs(epoch_us(c.timestamp) - epoch_us(s.started_at)) < 5000000
          ORDER BY abs(epoch_us(c.timestamp) - epoch_us(s.started_at)), c.timestamp, c.tool_use_id
          LIMIT 1) AS agent_type,
         s.model, p.prompt_summary, s.message_count, s.tool_call_count, s.total_tokens, s.started_at, s.ended_at,
         epoch_us(s.ended_at - s.started_at) / 1e6 AS duration_seconds
  FROM w_sub_base s LEFT JOIN w_sub_prompt p ON p.file_path = s.file_path
  WHERE s.started_at IS NOT NULL
),
w_file_access AS MATERIALIZED (
  SELECT session_id, file_path,
         CASE WHEN tool_name IN ('Read', 'read') THEN 'read' WHEN tool_name IN ('Edit', 'edit') THEN 'edit'
              WHEN tool_name IN ('Write', 'write') THEN 'write' WHEN tool_name IN ('Grep', 'grep') THEN 'grep'
              WHEN tool_name IN ('Glob', 'glob') THEN 'glob' ELSE 'other' END AS access_type,
         timestamp, tool_use_id,
         row_number() OVER (PARTITION BY session_id, file_path ORDER BY timestamp NULLS LAST, tool_use_id)
           AS repeat_count
  FROM w_tool_calls WHERE file_path IS NOT NULL
),
w_prompts AS MATERIALIZED (
  SELECT root, uuid, CAST(NULL AS VARCHAR) AS session_id, left(full_text, 2000) AS text,
         CASE WHEN full_text = '' THEN 0
              ELSE len(list_filter(regexp_split_to_array(full_text, '[' || (SELECT ws FROM params) || ']+'),
                                   lambda x: x <> '')) END AS word_count,
         timestamp, project_path, CAST(NULL AS BIGINT) AS turns_to_complete, false AS clarification_needed,
         0 AS tool_calls_triggered, full_text
  FROM (
    SELECT regexp_extract(file_path, '^(.*)/history\.jsonl$', 1) AS root,
           'prompt-' || coalesce(json_extract_string(t, '$.timestamp'), 'None') AS uuid,
           coalesce(json_extract_string(t, '$.display'), '') AS full_text,
           CASE WHEN coalesce(TRY_CAST(json_extract_string(t, '$.timestamp') AS BIGINT), 0) <> 0
                THEN TIMESTAMP '1970-01-01' + to_milliseconds(TRY_CAST(json_extract_string(t, '$.timestamp') AS BIGINT))
           END AS timestamp,
           CASE WHEN json_type(t, '$.project') IS NULL THEN '' ELSE json_extract_string(t, '$.project') END
             AS project_path,
           row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/history\.jsonl$', 1),
                                            'prompt-' || coalesce(json_extract_string(t, '$.timestamp'), 'None')
                              ORDER BY line_no, file_path) AS rn
    FROM w_lines WHERE src = 'history' AND status = 'ok')
  WHERE rn = 1
),
w_daily_stats AS MATERIALIZED (
  SELECT a.root, TRY_CAST(a.date_text AS DATE) AS date, a.message_count, a.session_count, a.tool_call_count,
         coalesce(t.tokens, MAP {}) AS tokens_by_model,
         coalesce(t.total, 0) AS total_tokens
  FROM (
    SELECT root, date_text, arg_max(mc, pos) AS message_count, arg_max(sc, pos) AS session_count,
           arg_max(tc, pos) AS tool_call_count
    FROM (
      SELECT regexp_extract(file_path, '^(.*)/stats-cache\.json$', 1) AS root, u.pos,
             json_extract_string(u.d, '$.date') AS date_text,
             coalesce(TRY_CAST(json_extract_string(u.d, '$.messageCount') AS BIGINT), 0) AS mc,
             coalesce(TRY_CAST(json_extract_string(u.d, '$.sessionCount') AS BIGINT), 0) AS sc,
             coalesce(TRY_CAST(json_extract_string(u.d, '$.toolCallCount') AS BIGINT), 0) AS tc
      FROM stats_files,
           LATERAL (SELECT unnest(json_extract(doc, '$.dailyActivity[*]')) AS d,
                           unnest(range(len(json_extract(doc, '$.dailyActivity[*]')))) AS pos) u
      WHERE json_valid(doc))
    GROUP BY root, date_text) a
  LEFT JOIN (
    SELECT root, date_text, arg_max(tokens, pos) AS tokens, arg_max(total, pos) AS total
    FROM (
      SELECT regexp_extract(file_path, '^(.*)/stats-cache\.json$', 1) AS root, u.pos,
             json_extract_string(u.d, '$.date') AS date_text,
             CAST(json_extract(u.d, '$.tokensByModel') AS MAP(VARCHAR, BIGINT)) AS tokens,
             (SELECT coalesce(sum(TRY_CAST(json_extract_string(u.d, '$.tokensByModel."' || k || '"') AS BIGINT)), 0)
              FROM (SELECT unnest(json_keys(json_extract(u.d, '$.tokensByModel'))) AS k)) AS total
      FROM stats_files,
           LATERAL (SELECT unnest(json_extract(doc, '$.dailyModelTokens[*]')) AS d,
                           unnest(range(len(json_extract(doc, '$.dailyModelTokens[*]')))) AS pos) u
      WHERE json_valid(doc))
    GROUP BY root, date_text) t ON t.root = a.root AND t.date_text = a.date_text
),
-- intent label of each prompt: first matching rule wins
w_prompts_labelled AS MATERIALIZED (
  SELECT root, uuid, session_id, text, word_count, timestamp, project_path, turns_to_complete,
         clarification_needed, tool_calls_triggered,
         CASE WHEN full_text = '' THEN NULL
              WHEN lt = '' THEN 'other'
              WHEN lt IN ('continue', 'yes', 'y', 'ok', 'go ahead', 'proceed', 'go', 'do it', 'sure', 'yep', 'yeah', 'k', 'keep going', 'next') THEN 'continue'
              WHEN starts_with(lt, '/') THEN 'command'
              WHEN contains(lt, '[pasted') THEN 'paste'
              WHEN starts_with(lt, 'fix ') OR starts_with(lt, 'debug ') OR starts_with(lt, 'why is') OR starts_with(lt, 'why does') OR starts_with(lt, 'what''s wrong') OR starts_with(lt, 'error ') OR starts_with(lt, 'broken ') OR starts_with(lt, 'failing ') OR starts_with(lt, 'crash')
                THEN 'fix'
              WHEN starts_with(lt, 'create ') OR starts_with(lt, 'build ') OR starts_with(lt, 'make ') OR starts_with(lt, 'add ') OR starts_with(lt, 'implement ') OR starts_with(lt, 'write ') OR starts_with(lt, 'generate ') OR starts_with(lt, 'scaffold ') OR starts_with(lt, 'new ')
                THEN 'create'
              WHEN starts_with(lt, 'refactor') OR starts_with(lt, 'clean up') OR starts_with(lt, 'simplify') OR starts_with(lt, 'optimize') OR starts_with(lt, 'reorganize') OR starts_with(lt, 'restructure')
                THEN 'refactor'
              WHEN starts_with(lt, 'what ') OR starts_with(lt, 'how ') OR starts_with(lt, 'why ') OR starts_with(lt, 'where ') OR starts_with(lt, 'which ') OR starts_with(lt, 'when ') OR starts_with(lt, 'explain') OR starts_with(lt, 'show me') OR starts_with(lt, 'tell me') OR starts_with(lt, 'describe') OR starts_with(lt, 'can you') OR starts_with(lt, 'could you') OR starts_with(lt, 'is there') OR starts_with(lt, 'are there') OR starts_with(lt, 'do we') OR starts_with(lt, 'does ')
                THEN 'question'
              WHEN starts_with(lt, 'update ') OR starts_with(lt, 'change ') OR starts_with(lt, 'modify ') OR starts_with(lt, 'edit ') OR starts_with(lt, 'rename ') OR starts_with(lt, 'replace ') OR starts_with(lt, 'swap ') OR starts_with(lt, 'switch ')
                THEN 'update'
              WHEN starts_with(lt, 'test ') OR starts_with(lt, 'run ') OR starts_with(lt, 'check ') OR starts_with(lt, 'execute ') OR starts_with(lt, 'start ') OR starts_with(lt, 'launch ') OR starts_with(lt, 'deploy ') OR starts_with(lt, 'push ') OR starts_with(lt, 'publish ')
                THEN 'execute'
              WHEN starts_with(lt, 'read ') OR starts_with(lt, 'look at') OR starts_with(lt, 'review ') OR starts_with(lt, 'examine ') OR starts_with(lt, 'inspect ') OR starts_with(lt, 'audit ') OR starts_with(lt, 'check out')
                THEN 'review'
              WHEN starts_with(lt, 'find ') OR starts_with(lt, 'search ') OR starts_with(lt, 'grep ') OR starts_with(lt, 'locate ') OR starts_with(lt, 'look for') OR starts_with(lt, 'where is') OR starts_with(lt, 'which file')
                THEN 'search'
              WHEN starts_with(lt, 'install ') OR starts_with(lt, 'setup ') OR starts_with(lt, 'configure ') OR starts_with(lt, 'set up') OR starts_with(lt, 'init ') OR starts_with(lt, 'initialize ') OR starts_with(lt, 'config ')
                THEN 'configure'
              WHEN starts_with(lt, 'move ') OR starts_with(lt, 'copy ') OR starts_with(lt, 'delete ') OR starts_with(lt, 'remove ') OR starts_with(lt, 'trash ') OR starts_with(lt, 'mv ') OR starts_with(lt, 'cp ') OR starts_with(lt, 'rm ')
                THEN 'fileops'
              WHEN starts_with(lt, 'document ') OR starts_with(lt, 'docs ') OR starts_with(lt, 'readme ') OR starts_with(lt, 'comment ') OR starts_with(lt, 'annotate ') OR starts_with(lt, 'describe ')
                THEN 'document'
              WHEN starts_with(lt, 'analyze ') OR starts_with(lt, 'compare ') OR starts_with(lt, 'diff ') OR starts_with(lt, 'measure ') OR starts_with(lt, 'count ') OR starts_with(lt, 'list ') OR starts_with(lt, 'summarize ') OR starts_with(lt, 'report ')
                THEN 'analyze'
              WHEN starts_with(lt, 'commit ') OR starts_with(lt, 'push ') OR starts_with(lt, 'pull ') OR starts_with(lt, 'merge ') OR starts_with(lt, 'branch ') OR starts_with(lt, 'git ') OR starts_with(lt, 'pr ') OR starts_with(lt, 'rebase ')
                THEN 'git'
              ELSE 'other' END AS pattern
  FROM (SELECT *, trim(lower(full_text), (SELECT ws FROM params)) AS lt FROM w_prompts)
),
w_bound AS (
  SELECT CAST((SELECT as_of FROM params) AS TIMESTAMP) AS as_of_ts
)
