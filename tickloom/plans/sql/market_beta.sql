WITH paired AS (
    SELECT symbol, log_return AS own, median(log_return) OVER (PARTITION BY window_start) AS market
    FROM ${interval_returns}
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) = max(market) THEN NULL
            WHEN min(own) = max(own) THEN 0
            ELSE regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired
GROUP BY symbol
HAVING count(*) >= 24
