-- Sums of open and close per symbol and 10-minute window sliding by 5 minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       symbol,
       count(*) AS tick_count,
       sum(open_units) / count(*) / 1e8 AS avg_open,
       sum(close_units) / count(*) / 1e8 AS avg_close,
       sum(close_units - open_units) / count(*) / 1e8 AS profit,
       sum(close_units - open_units) * 1000000000000 // count(*) AS exact_profit
FROM ${flat_ticks}, unnest([0, 5]) AS slides(back)
WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
GROUP BY window_start, symbol
