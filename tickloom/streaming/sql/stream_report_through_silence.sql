WITH records AS (FROM ${message_contents} WHERE topic = 'quotes'),
totals AS (
    SELECT interval_start + INTERVAL 10 MINUTE AS window_end, symbol,
           sum(volume_units) AS units, max(arrived_at) AS last_tick
    FROM records
    WHERE symbol IS NOT NULL AND volume IS NOT NULL
    GROUP BY ALL
),
marks AS (
    SELECT unnest(generate_series(
        min(window_end), (SELECT max(arrived_at) FROM records) + INTERVAL 60 MINUTE, INTERVAL 10 MINUTE
    )) AS report_at
    FROM totals
)
SELECT report_at,
       CAST(row_number() OVER (PARTITION BY report_at ORDER BY sum(units) DESC, symbol) AS INT) AS volume_rank,
       symbol, sum(units) / 1e8 AS running_volume,
       max(max(last_tick)) OVER (PARTITION BY report_at) AS last_tick_at
FROM marks JOIN totals ON window_end <= report_at
GROUP BY report_at, symbol
QUALIFY volume_rank <= 4
