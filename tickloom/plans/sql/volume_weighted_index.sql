WITH bars AS (
    SELECT interval_start, symbol, last(close ORDER BY arrived_at, tick_id) AS price, sum(volume) AS volume
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND volume IS NOT NULL AND close > 0
    GROUP BY interval_start, symbol
),
moves AS (
    SELECT later.interval_start AS window_start, count(earlier.symbol) AS member_count,
           sum(earlier.volume * ln(later.price / earlier.price)) / nullif(sum(earlier.volume), 0) AS move
    FROM bars AS later
    LEFT JOIN bars AS earlier
      ON earlier.symbol = later.symbol AND earlier.interval_start + INTERVAL 10 MINUTE = later.interval_start
    GROUP BY later.interval_start
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, member_count,
       100 * product(exp(coalesce(move, 0))) OVER (ORDER BY window_start) AS index_level
FROM moves
