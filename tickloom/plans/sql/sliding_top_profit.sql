SELECT window_start, window_end, symbol, profit
FROM ${sliding_profit_ranking}
WHERE profit_rank = 1
