SELECT CAST(arrived_at AS DATE) AS trade_date, symbol, count(*) AS tick_count, sum(volume) AS volume,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (SELECT DISTINCT * FROM ${decode_messages} WHERE topic = 'quotes')
GROUP BY trade_date, symbol
