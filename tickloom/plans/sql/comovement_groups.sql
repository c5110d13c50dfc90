WITH RECURSIVE pairs AS ${correlated_pairs},
links AS (
    SELECT symbol_a AS here, symbol_b AS there FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS reached FROM ${interval_prices}
    UNION
    SELECT symbol, there FROM reachable JOIN links ON here = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size
FROM reachable
GROUP BY symbol
