SELECT interval_start AS window_start, interval_start + INTERVAL 10 MINUTE AS window_end, symbol,
       first(open ORDER BY arrived_at, tick_id) AS open_price,
       max(greatest(open, high, low, close)) AS high_price,
       min(least(open, high, low, close)) AS low_price,
       last(close ORDER BY arrived_at, tick_id) AS close_price,
       sum(volume) AS volume,
       count(*) AS tick_count
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
GROUP BY interval_start, symbol
