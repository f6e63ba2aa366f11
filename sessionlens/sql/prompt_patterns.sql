SELECT pattern, count(*) AS count, avg(word_count) AS avg_words
FROM w_prompts_labelled WHERE pattern IS NOT NULL AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY pattern ORDER BY count DESC, pattern
