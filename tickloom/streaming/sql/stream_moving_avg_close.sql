SELECT window_start, window_end, symbol, tick_count, closes / tick_count / 1e8 AS avg_close
FROM ${feed_price_totals}
