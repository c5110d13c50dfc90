SELECT window_start, window_end, symbol, tick_count, avg_close
FROM ${sliding_price_totals}
