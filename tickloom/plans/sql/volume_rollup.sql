SELECT ['symbol_day', 'symbol', 'day', 'total'][grouping(symbol, trade_date) + 1] AS grain,
       symbol, trade_date,
       count(*) AS tick_count, sum(volume) AS volume, count(DISTINCT interval_start) AS active_intervals
FROM (
    SELECT *, CAST(arrived_at AS DATE) AS trade_date
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND volume IS NOT NULL
)
GROUP BY CUBE (symbol, trade_date)
HAVING count(*) > 0
