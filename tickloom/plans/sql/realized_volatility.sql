SELECT symbol, CAST(window_start AS DATE) AS trade_date, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM ${interval_returns}
GROUP BY symbol, trade_date
