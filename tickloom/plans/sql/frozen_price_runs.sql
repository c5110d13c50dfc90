WITH marked AS (
    SELECT *, NOT coalesce(lag(open) OVER arrivals = open AND lag(close) OVER arrivals = close, false) AS moved
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
    WINDOW arrivals AS (PARTITION BY symbol ORDER BY arrived_at, tick_id)
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY symbol ORDER BY arrived_at, tick_id) AS run FROM marked
)
SELECT first(tick_id ORDER BY arrived_at, tick_id) AS first_tick_id, symbol,
       min(arrived_at) AS run_start, max(arrived_at) AS run_end, count(*) AS tick_count,
       min(open) AS open_price, min(close) AS close_price
FROM numbered
GROUP BY symbol, run
HAVING tick_count >= 5 AND run_end >= run_start + INTERVAL 10 MINUTE
