WITH used AS (
    SELECT *, date_trunc('hour', arrived_at) AS hour_start
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND close_units > 0
),
medians AS (
    SELECT symbol, hour_start, closes[(len(closes) + 1) // 2] + closes[len(closes) // 2 + 1] AS doubled
    FROM (SELECT symbol, hour_start, list(close_units ORDER BY close_units) AS closes FROM used GROUP BY ALL)
    WHERE len(closes) >= 3
)
SELECT tick_id, symbol, arrived_at, close_units / 1e8 AS close_price, doubled / 2e8 AS median_close,
       2 * close_units / doubled AS price_ratio
FROM used JOIN medians USING (symbol, hour_start)
WHERE 5 * abs(2 * close_units - doubled) > doubled
