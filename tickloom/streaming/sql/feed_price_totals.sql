-- Sums of open and close in the live topic per symbol and 10-minute window sliding by 5 minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       symbol, count(*) AS tick_count, sum(close_units) AS closes, sum(close_units - open_units) AS gain
FROM ${message_contents}, unnest([0, 5]) AS slides(back)
WHERE topic = 'quotes' AND symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
GROUP BY window_start, symbol
