SELECT tick_id, symbol, event_time,
       max(event_time) OVER (
           PARTITION BY symbol ORDER BY arrived_at, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen,
       epoch_ms(newest_seen) - epoch_ms(event_time) AS behind_ms
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND event_time <= arrived_at
QUALIFY event_time < newest_seen
