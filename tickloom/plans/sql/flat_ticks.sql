-- Every stored tick with flat fields: null unless finite, and also as whole units of 10^-8.
-- An amount too large for these decimals is an error here, so that no statement passes over one.
SELECT *,
       CAST(CAST(CAST(open AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS open_units,
       CAST(CAST(CAST(close AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS close_units,
       CAST(CAST(CAST(volume AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS volume_units
FROM (
    SELECT *,
           time_bucket(INTERVAL 10 MINUTE, arrived_at) AS interval_start,
           CASE WHEN regexp_full_match(tick_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}')
                 AND tick_time NOT LIKE '0000%'
                THEN TRY_CAST(tick_time AS TIMESTAMP) END AS event_time,
           CASE WHEN isfinite(price_data.open) THEN price_data.open END AS open,
           CASE WHEN isfinite(price_data.high) THEN price_data.high END AS high,
           CASE WHEN isfinite(price_data.low) THEN price_data.low END AS low,
           CASE WHEN isfinite(price_data.close) THEN price_data.close END AS close,
           CASE WHEN isfinite(price_data.volume) THEN abs(price_data.volume) END AS volume
    FROM ticks
)
