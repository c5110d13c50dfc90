SELECT symbol, tick_id, event_time, arrived_at, open AS open_price, close AS close_price, volume
FROM ${flat_ticks}
WHERE symbol IS NOT NULL AND close IS NOT NULL AND event_time <= arrived_at
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, arrived_at DESC, tick_id DESC) = 1
