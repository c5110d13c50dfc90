WITH sums AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, arrived_at) + to_minutes(ahead) AS window_end,
           sum(close_units) FILTER (ahead <= 10) AS fast_sum, count(*) FILTER (ahead <= 10) AS fast_count,
           sum(close_units) AS slow_sum, count(*) AS slow_count
    FROM ${flat_ticks}, generate_series(5, 60, 5) AS reaches(ahead)
    WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
    GROUP BY symbol, window_end
)
SELECT symbol, window_end, if(fast_sum * slow_count > slow_sum * fast_count, 'buy', 'sell') AS advice,
       fast_sum / fast_count / 1e8 AS fast_avg, slow_sum / slow_count / 1e8 AS slow_avg
FROM sums
WHERE fast_sum * slow_count <> slow_sum * fast_count
QUALIFY advice <> lag(advice) OVER (PARTITION BY symbol ORDER BY window_end)
