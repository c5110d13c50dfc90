WITH steps AS (
    SELECT symbol, window_end, last_close - lag(last_close) OVER (PARTITION BY symbol ORDER BY window_end) AS change
    FROM ${interval_prices}
    QUALIFY change IS NOT NULL
),
histories AS (
    SELECT symbol, window_end,
           list(greatest(change, 0)) OVER so_far AS gains, list(greatest(-change, 0)) OVER so_far AS losses
    FROM steps
    WINDOW so_far AS (PARTITION BY symbol ORDER BY window_end)
),
smoothed AS (
    SELECT symbol, window_end,
           list_reduce([list_avg(gains[:14])] || gains[15:], lambda mean, step: (mean * 13 + step) / 14) AS gain,
           list_reduce([list_avg(losses[:14])] || losses[15:], lambda mean, step: (mean * 13 + step) / 14) AS loss
    FROM histories
    WHERE len(gains) >= 14
)
SELECT symbol, window_end, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS strength
FROM smoothed
