SELECT model, sum(cache_read_tokens) AS cache_reads, sum(input_tokens) AS direct_input,
       sum(cache_create_tokens) AS cache_creates,
       CASE WHEN sum(cache_read_tokens) + sum(input_tokens) = 0 THEN 0.0
            ELSE round(100.0 * sum(cache_read_tokens) / (sum(cache_read_tokens) + sum(input_tokens)), 1) END AS cache_pct
FROM w_messages WHERE model <> '' AND timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY
GROUP BY model ORDER BY cache_reads DESC, model
