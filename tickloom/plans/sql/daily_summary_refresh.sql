SELECT CAST(arrived_at AS DATE) AS trade_date, symbol, count(*) AS tick_count,
       first(open_units ORDER BY arrived_at, tick_id) / 1e8 AS first_open,
       last(close_units ORDER BY arrived_at, tick_id) / 1e8 AS last_close,
       sum(close_units) / count(*) / 1e8 AS avg_close,
       sum(close_units - open_units) / count(*) / 1e8 AS profit,
       sum(volume_units) / 1e8 AS volume
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL AND volume_units IS NOT NULL
GROUP BY trade_date, symbol
