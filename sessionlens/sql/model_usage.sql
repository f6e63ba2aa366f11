SELECT model, count(*) AS messages, sum(input_tokens + output_tokens) AS tokens,
       sum(cache_read_tokens) AS cache_reads
FROM w_messages WHERE model <> '' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY model ORDER BY messages DESC, model
