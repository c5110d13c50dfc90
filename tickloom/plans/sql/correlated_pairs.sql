WITH returns AS ${interval_returns}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_count,
       corr(a.log_return, b.log_return) AS correlation
FROM returns AS a JOIN returns AS b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING shared_count >= 24 AND correlation >= 0.6
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
