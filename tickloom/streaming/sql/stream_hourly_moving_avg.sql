SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       symbol, count(*) AS tick_count, sum(close_units) / count(*) / 1e8 AS avg_close
FROM ${message_contents}, range(0, 60, 5) AS slides(back)
WHERE topic = 'quotes' AND symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
GROUP BY window_start, symbol
