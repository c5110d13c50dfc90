SELECT symbol, event_time,
       new.open AS open_price, new.high AS high_price, new.low AS low_price, new.close AS close_price,
       new.volume AS volume,
       CASE WHEN old IS NULL THEN 'inserted'
            WHEN fetched IS NULL THEN 'kept'
            WHEN old IS NOT DISTINCT FROM fetched THEN 'confirmed'
            ELSE 'updated' END AS merge_action
FROM (SELECT *, coalesce(fetched, old) AS new FROM ${tick_versions})
