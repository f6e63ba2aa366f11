SELECT greatest(0, least(100, CAST(trunc(100 - (100.0 * p.o / CASE WHEN p.n = 0 THEN 1 ELSE p.n END) * 0.5
                                       - greatest(0.0, 10 - p.a) * 3) AS INTEGER))) AS prompt_score FROM (SELECT count(*) AS n, count(*) FILTER (WHERE pattern = 'other') AS o, coalesce(avg(word_count), 0.0) AS a
       FROM w_prompts_labelled WHERE timestamp >= (SELECT as_of_ts FROM w_bound) - INTERVAL 7 DAY) p
