SELECT topic, partition_id, record_offset, arrived_at, symbol, tick_time,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume
FROM ${message_contents}
WHERE reason IS NULL
