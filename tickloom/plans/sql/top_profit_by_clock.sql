WITH winners AS (
    SELECT clock,
           time_bucket(INTERVAL 5 MINUTE, if(clock = 'event', event_time, arrived_at)) - to_minutes(back) AS window_start,
           symbol,
           sum(close_units - open_units) / count(*) / 1e8 AS profit
    FROM ${flat_ticks}, unnest([0, 5]) AS slides(back), unnest(['arrival', 'event']) AS clocks(clock)
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND open_units IS NOT NULL AND close_units IS NOT NULL
    GROUP BY clock, window_start, symbol
    QUALIFY row_number() OVER (
        PARTITION BY clock, window_start
        ORDER BY sum(close_units - open_units) * 1000000000000 // count(*) DESC, symbol
    ) = 1
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       arrival.symbol AS arrival_symbol, arrival.profit AS arrival_profit,
       event.symbol AS event_symbol, event.profit AS event_profit,
       coalesce(arrival.symbol = event.symbol, false) AS same_pick
FROM (FROM winners WHERE clock = 'arrival') AS arrival
FULL JOIN (FROM winners WHERE clock = 'event') AS event USING (window_start)
