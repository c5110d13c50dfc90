SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       symbol, count(*) AS tick_count, sum(close_units) / count(*) / 1e8 AS avg_close
FROM ${flat_ticks}, unnest([0, 5]) AS slides(back)
WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
  AND arrived_at < window_start + INTERVAL 11 MINUTE
GROUP BY window_start, symbol
