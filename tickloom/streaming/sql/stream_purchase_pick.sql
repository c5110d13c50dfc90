SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY units DESC, symbol) AS INT) AS volume_rank,
       symbol, units / 1e8 AS volume, volume_rank = 1 AS buy
FROM ${feed_volume_totals}
QUALIFY volume_rank <= 4
