SELECT root, uuid, text, word_count, project_path, timestamp
FROM w_prompts_labelled WHERE word_count > 50 AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
ORDER BY word_count DESC, root, uuid LIMIT 10
