WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND volume IS NOT NULL
)
SELECT window_start, window_end, symbol, count(*) AS tick_count, sum(volume) AS volume,
       count(*) FILTER (arrived_at >= window_end) AS late_count,
       coalesce(sum(volume) FILTER (arrived_at >= window_end), 0) AS late_volume
FROM placed
GROUP BY window_start, window_end, symbol
