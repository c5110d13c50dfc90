SELECT window_start, window_end, volume_rank, symbol, volume, volume_rank = 1 AS buy
FROM ${interval_volume_ranking}
WHERE volume_rank <= 4
