-- Logarithmic returns between directly neighbouring intervals.
WITH prices AS ${interval_prices}
SELECT later.symbol, later.window_start, ln(later.last_close / earlier.last_close) AS log_return
FROM prices AS later
JOIN prices AS earlier ON earlier.symbol = later.symbol AND earlier.window_end = later.window_start
