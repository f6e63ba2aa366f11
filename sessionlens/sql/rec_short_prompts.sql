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
       FROM w_prompts_labelled WHERE pattern IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) WHERE very_short > 10
