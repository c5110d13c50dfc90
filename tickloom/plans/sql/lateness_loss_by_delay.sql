WITH judged AS (
    SELECT *, arrived_at >= time_bucket(INTERVAL 10 MINUTE, event_time) + to_minutes(10 + wait_minutes) AS lost
    FROM ${flat_ticks}, unnest([0, 1, 5, 15, 60, 360]) AS waits(wait_minutes)
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, wait_minutes, count(*) AS tick_count, count(*) FILTER (lost) AS lost_count,
       coalesce(sum(volume) FILTER (lost), 0) AS lost_volume
FROM judged
GROUP BY symbol, wait_minutes
