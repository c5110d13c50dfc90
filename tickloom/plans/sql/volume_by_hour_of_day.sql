WITH traded AS (
    SELECT symbol, hour(window_start) AS hour_of_day, sum(tick_count) AS ticks, sum(units) AS units
    FROM ${interval_volume_totals}
    GROUP BY ALL
),
hours AS (SELECT symbol, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT symbol FROM traded))
SELECT symbol, CAST(hour_of_day AS INT) AS hour_of_day,
       CAST(coalesce(ticks, 0) AS BIGINT) AS tick_count,
       coalesce(units, 0) / 1e8 AS volume,
       coalesce(units, 0) / nullif(sum(units) OVER (PARTITION BY symbol), 0) AS volume_share,
       row_number() OVER (PARTITION BY symbol ORDER BY coalesce(units, 0) DESC, hour_of_day) = 1 AS is_peak
FROM hours LEFT JOIN traded USING (symbol, hour_of_day)
