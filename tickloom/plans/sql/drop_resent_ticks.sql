SELECT first(tick_id ORDER BY arrived_at, tick_id) AS tick_id,
       min(arrived_at) AS arrived_at,
       symbol,
       tick_time,
       count(*) AS copy_count
FROM ticks
GROUP BY symbol, tick_time,
         price_data.open, price_data.high, price_data.low, price_data.close, price_data.volume,
         CASE WHEN symbol IS NULL OR tick_time IS NULL THEN ticks.tick_id END
