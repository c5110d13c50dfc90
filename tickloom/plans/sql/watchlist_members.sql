-- The different symbols on each list.
SELECT DISTINCT watchlist_id, symbol
FROM (SELECT watchlist_id, unnest(symbols) AS symbol FROM watchlists)
WHERE symbol IS NOT NULL
