WITH symbols AS (
    SELECT interval_start, sum(close_units - open_units) AS gain, sum(volume_units) AS units
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL AND volume_units IS NOT NULL
    GROUP BY interval_start, symbol
)
SELECT interval_start AS window_start, interval_start + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (gain > 0) AS rising_count,
       count(*) FILTER (gain < 0) AS falling_count,
       count(*) FILTER (gain = 0) AS flat_count,
       coalesce(sum(units) FILTER (gain > 0), 0) / 1e8 AS rising_volume,
       coalesce(sum(units) FILTER (gain < 0), 0) / 1e8 AS falling_volume,
       CAST(sum(sum(sign(gain))) OVER (ORDER BY interval_start) AS BIGINT) AS breadth_line
FROM symbols
GROUP BY interval_start
