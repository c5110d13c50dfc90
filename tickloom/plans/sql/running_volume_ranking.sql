WITH totals AS ${interval_volume_totals}
FROM ${running_volume_grid}
