SELECT window_start, window_end, symbol, tick_count, units / 1e8 AS volume,
       sum(units) OVER (PARTITION BY symbol ORDER BY window_start) / 1e8 AS running_volume
FROM ${feed_volume_totals}
