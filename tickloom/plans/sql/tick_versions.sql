-- Per symbol and event time: the latest stored version as old, the latest fetched one as fetched.
WITH stored AS (SELECT 'stored' AS origin, * FROM ${flat_ticks}),
fetched AS (
    WITH ticks AS (
        SELECT backfill_id AS tick_id, fetched_at AS arrived_at, symbol, tick_time, price_data
        FROM backfill_ticks
    )
    SELECT 'fetched' AS origin, * FROM ${flat_ticks}
),
versions AS (
    SELECT *, struct_pack(open, high, low, close, volume, open_units, close_units, volume_units) AS prices
    FROM (FROM stored UNION ALL BY NAME FROM fetched)
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
      AND open IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol,
       event_time,
       last(prices ORDER BY arrived_at, tick_id) FILTER (origin = 'stored') AS old,
       last(prices ORDER BY arrived_at, tick_id) FILTER (origin = 'fetched') AS fetched
FROM versions
GROUP BY symbol, event_time
