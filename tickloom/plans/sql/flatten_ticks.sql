SELECT tick_id, arrived_at, symbol, event_time,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume
FROM ${flat_ticks}
