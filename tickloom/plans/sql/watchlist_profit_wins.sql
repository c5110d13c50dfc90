WITH contests AS (
    SELECT *, window_start IS NOT NULL AND row_number() OVER (
               PARTITION BY watchlist_id, window_start ORDER BY exact_profit DESC, symbol
           ) = 1 AS won
    FROM ${watchlist_members} LEFT JOIN ${sliding_price_totals} USING (symbol)
)
SELECT watchlist_id, symbol, count(window_start) AS window_count, count(*) FILTER (won) AS win_count,
       count(*) FILTER (won AND profit > 0) AS gainful_win_count
FROM contests
GROUP BY watchlist_id, symbol
