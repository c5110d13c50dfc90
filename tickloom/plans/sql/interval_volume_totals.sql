-- Volume per symbol and 10-minute interval.
SELECT interval_start AS window_start,
       interval_start + INTERVAL 10 MINUTE AS window_end,
       symbol,
       count(*) AS tick_count,
       sum(volume_units) AS units
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND volume_units IS NOT NULL
GROUP BY interval_start, symbol
