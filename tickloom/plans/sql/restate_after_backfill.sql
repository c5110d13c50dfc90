WITH sums AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, symbol,
           count(old) AS old_count, count(*) AS new_count,
           sum(old.close_units - old.open_units) AS old_gain, sum(new.close_units - new.open_units) AS new_gain,
           coalesce(sum(old.volume_units), 0) AS old_units, sum(new.volume_units) AS new_units
    FROM (SELECT *, coalesce(fetched, old) AS new FROM ${tick_versions})
    GROUP BY window_start, symbol
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, old_count, new_count,
       old_gain / old_count / 1e8 AS old_profit, new_gain / new_count / 1e8 AS new_profit,
       old_units / 1e8 AS old_volume, new_units / 1e8 AS new_volume
FROM sums
WHERE old_count <> new_count OR old_gain <> new_gain OR old_units <> new_units
