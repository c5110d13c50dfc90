WITH ratios AS (
    SELECT symbol, close / max(close) OVER so_far AS from_peak, close / min(close) OVER so_far AS from_trough
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND close > 0
    WINDOW so_far AS (PARTITION BY symbol ORDER BY arrived_at, tick_id)
)
SELECT symbol, count(*) AS tick_count, 1 - min(from_peak) AS max_drawdown, max(from_trough) - 1 AS max_runup
FROM ratios
GROUP BY symbol
