SELECT 1 AS analysis, window_end, symbol, avg_close AS amount FROM ${stream_moving_avg_close}
UNION ALL
SELECT 2, window_end, symbol, profit FROM ${stream_top_profit}
UNION ALL
SELECT 3, window_end, symbol, running_volume FROM ${stream_running_volume_top_four}
