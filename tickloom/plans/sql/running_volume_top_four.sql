SELECT window_end, volume_rank, symbol, running_volume
FROM ${running_volume_ranking}
WHERE volume_rank <= 4
