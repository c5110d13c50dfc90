WITH sums AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start,
           symbol, sum(close_units - open_units) AS gain, sum(open_units) AS opens
    FROM ${flat_ticks}, unnest([0, 5]) AS slides(back)
    WHERE symbol IS NOT NULL AND open_units > 0 AND close_units > 0
    GROUP BY window_start, symbol
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       if(gain > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (
           PARTITION BY window_start, gain > 0 ORDER BY abs(gain) * 1000000000000000000 // opens DESC, symbol
       ) AS INT) AS side_rank,
       symbol,
       100 * gain / opens AS gain_percent
FROM sums
WHERE gain <> 0
QUALIFY side_rank <= 4
