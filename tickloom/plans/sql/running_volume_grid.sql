-- From `totals` per symbol and interval: every known symbol's running volume and rank per interval.
WITH grid AS (
    SELECT symbol,
           unnest(generate_series(min(window_end), (SELECT max(window_end) FROM totals), INTERVAL 10 MINUTE)) AS window_end
    FROM totals
    GROUP BY symbol
),
running AS (
    SELECT window_end, symbol, coalesce(units, 0) AS units,
           sum(units) OVER (PARTITION BY symbol ORDER BY window_end) AS running_units
    FROM grid LEFT JOIN totals USING (symbol, window_end)
)
SELECT window_end, symbol, units / 1e8 AS volume, running_units / 1e8 AS running_volume,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY running_units DESC, symbol) AS INT) AS volume_rank
FROM running
