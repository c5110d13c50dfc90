SELECT window_start, window_end, symbol, gain / tick_count / 1e8 AS profit
FROM ${feed_price_totals}
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY gain * 1000000000000 // tick_count DESC, symbol) = 1
