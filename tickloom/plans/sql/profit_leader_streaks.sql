WITH leaders AS (
    SELECT *, (lag(symbol) OVER timeline, lag(window_end) OVER timeline)
              IS DISTINCT FROM (symbol, window_end - INTERVAL 5 MINUTE) AS takes_over
    FROM ${sliding_top_profit}
    WINDOW timeline AS (ORDER BY window_end)
)
SELECT min(window_end) AS first_window_end, max(window_end) AS last_window_end, symbol,
       count(*) AS window_count, max(profit) AS best_profit
FROM (SELECT *, count(*) FILTER (takes_over) OVER (ORDER BY window_end) AS streak FROM leaders)
GROUP BY streak, symbol
