SELECT project_path, count(*) AS prompts, avg(word_count) AS avg_words
FROM w_prompts_labelled WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY project_path ORDER BY prompts DESC, project_path NULLS LAST LIMIT 15
