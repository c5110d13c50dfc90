SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       symbol,
       sum(volume_units) / 1e8 AS volume,
       sum(close_units) / count(*) / 1e8 AS avg_close,
       sum(close_units * volume_units) / nullif(sum(volume_units), 0) / 1e8 AS weighted_close
FROM ${flat_ticks}, unnest([0, 5]) AS slides(back)
WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL AND volume_units IS NOT NULL
GROUP BY window_start, symbol
