-- The last positive close per symbol and 10-minute interval.
SELECT symbol,
       interval_start AS window_start,
       interval_start + INTERVAL 10 MINUTE AS window_end,
       last(close ORDER BY arrived_at, tick_id) AS last_close
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND close > 0
GROUP BY symbol, interval_start
