WITH totals AS (
    SELECT interval_start AS window_start, symbol, count(*) AS ticks, sum(close_units) AS closes,
           sum(close_units - open_units) AS gain, sum(volume_units) AS units
    FROM ${message_contents}
    WHERE topic = 'quotes' AND symbol IS NOT NULL
      AND open_units IS NOT NULL AND close_units IS NOT NULL AND volume_units IS NOT NULL
    GROUP BY interval_start, symbol
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
       closes / ticks / 1e8 AS avg_close, gain / ticks / 1e8 AS profit, units / 1e8 AS volume,
       sum(units) OVER (PARTITION BY symbol ORDER BY window_start) / 1e8 AS running_volume,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY gain * 1000000000000 // ticks DESC, symbol
       ) AS INT) AS profit_rank,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY units DESC, symbol) AS INT) AS volume_rank,
       profit_rank = 1 AND volume_rank = 1 AS both_pick
FROM totals
