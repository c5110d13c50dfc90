SELECT symbol, window_end, last_close,
       list_reduce(history, lambda ema, price: ema + (price - ema) * 2 / 13) AS fast_ema,
       list_reduce(history, lambda ema, price: ema + (price - ema) * 2 / 27) AS slow_ema
FROM (
    SELECT *, list(last_close) OVER (PARTITION BY symbol ORDER BY window_end) AS history
    FROM ${interval_prices}
)
