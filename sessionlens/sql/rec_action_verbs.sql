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
WHERE other_pct > 60
