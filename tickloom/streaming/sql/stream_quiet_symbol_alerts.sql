SELECT symbol, arrived_at AS last_seen, arrived_at + INTERVAL 10 MINUTE AS alert_at,
       lead(arrived_at) OVER (PARTITION BY symbol ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT symbol, arrived_at FROM ticks WHERE symbol IS NOT NULL)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > alert_at
