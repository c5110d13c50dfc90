SELECT window_start, window_end, symbol, units / 1e8 AS volume,
       sum(units) OVER hour_before / count(*) OVER hour_before / 1e8 AS usual_volume,
       volume / usual_volume AS surge_ratio
FROM ${interval_volume_totals}
WINDOW hour_before AS (
    PARTITION BY symbol ORDER BY window_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING
)
QUALIFY count(*) OVER hour_before >= 3 AND sum(units) OVER hour_before > 0
    AND units * count(*) OVER hour_before > 3 * sum(units) OVER hour_before
