WITH traded AS (
    SELECT symbol, date_trunc('minute', arrived_at) AS traded_at,
           count(*) AS ticks, last(close ORDER BY arrived_at, tick_id) AS close_price
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND close IS NOT NULL
    GROUP BY symbol, traded_at
),
grid AS (
    SELECT symbol, unnest(generate_series(min(traded_at), max(traded_at), INTERVAL 1 MINUTE)) AS minute_start
    FROM traded
    GROUP BY symbol
)
SELECT grid.symbol, minute_start, if(traded_at = minute_start, ticks, 0) AS tick_count, close_price,
       date_diff('minute', traded_at, minute_start) AS stale_minutes
FROM grid ASOF JOIN traded ON traded.symbol = grid.symbol AND minute_start >= traded_at
