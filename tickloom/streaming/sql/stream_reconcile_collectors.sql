WITH feed AS (
    SELECT interval_start, symbol, count(*) AS ticks, sum(close_units) AS closes
    FROM ${message_contents}
    WHERE topic = 'quotes' AND symbol IS NOT NULL AND close IS NOT NULL
    GROUP BY ALL
),
store AS (
    SELECT interval_start, symbol, count(*) AS ticks, sum(close_units) AS closes
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND close IS NOT NULL
    GROUP BY ALL
)
SELECT interval_start AS window_start, interval_start + INTERVAL 10 MINUTE AS window_end, symbol,
       coalesce(feed.ticks, 0) AS feed_count, coalesce(store.ticks, 0) AS store_count,
       feed.closes / feed.ticks / 1e8 AS feed_close, store.closes / store.ticks / 1e8 AS store_close,
       CASE WHEN store.ticks IS NULL THEN 'feed_only'
            WHEN feed.ticks IS NULL THEN 'store_only'
            WHEN 100 * abs(feed.closes * store.ticks - store.closes * feed.ticks) > abs(store.closes) * feed.ticks
                THEN 'differ'
            ELSE 'agree' END AS status
FROM feed FULL JOIN store USING (interval_start, symbol)
