WITH totals AS ${feed_volume_totals}
SELECT window_end, volume_rank, symbol, running_volume
FROM ${running_volume_grid}
WHERE volume_rank <= 4
