SELECT * EXCLUDE (exact_profit),
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY exact_profit DESC, symbol) AS INT) AS profit_rank
FROM ${sliding_price_totals}
