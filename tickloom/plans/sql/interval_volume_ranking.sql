SELECT window_start, window_end, symbol, tick_count,
       units / 1e8 AS volume,
       units / nullif(sum(units) OVER (PARTITION BY window_start), 0) AS volume_share,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY units DESC, symbol) AS INT) AS volume_rank
FROM ${interval_volume_totals}
