SELECT symbol, window_end, last_close,
       avg(last_close) OVER recent AS middle_band,
       avg(last_close) OVER recent - 2 * stddev_pop(last_close) OVER recent AS lower_band,
       avg(last_close) OVER recent + 2 * stddev_pop(last_close) OVER recent AS upper_band
FROM ${interval_prices}
WINDOW recent AS (PARTITION BY symbol ORDER BY window_end ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
