SELECT watchlist_id, window_start, window_end,
       first(symbol ORDER BY units DESC, symbol) AS symbol,
       max(units) / 1e8 AS volume,
       CAST(count(*) AS INT) AS traded_members,
       sum(units) / 1e8 AS list_volume
FROM ${watchlist_members} JOIN ${interval_volume_totals} USING (symbol)
GROUP BY watchlist_id, window_start, window_end
