WITH different AS (
    SELECT DISTINCT symbol, event_time, price_data, volume
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND volume IS NOT NULL
      AND event_time BETWEEN arrived_at - INTERVAL 12 HOUR AND arrived_at + INTERVAL 12 HOUR
)
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       symbol, count(*) AS tick_count, sum(volume) AS volume
FROM different
GROUP BY window_start, symbol
