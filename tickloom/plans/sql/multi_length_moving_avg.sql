WITH panes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS pane, count(*) AS ticks, sum(close_units) AS closes
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
    GROUP BY symbol, pane
),
reaches AS (
    SELECT length_minutes, unnest(generate_series(5, length_minutes, 5)) AS ahead
    FROM unnest([10, 60, 1440]) AS lengths(length_minutes)
)
SELECT length_minutes, pane + to_minutes(ahead) AS window_end, symbol,
       CAST(sum(ticks) AS BIGINT) AS tick_count, sum(closes) / sum(ticks) / 1e8 AS avg_close
FROM panes, reaches
GROUP BY length_minutes, window_end, symbol
