WITH used AS (FROM ${flat_ticks} WHERE symbol IS NOT NULL AND close > 0),
busiest AS (SELECT symbol AS base_symbol FROM used GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
base AS (
    SELECT arrived_at AS base_at, max(tick_id) AS base_id, arg_max(close, tick_id) AS base_close
    FROM used JOIN busiest ON symbol = base_symbol
    GROUP BY arrived_at
)
SELECT tick_id, symbol, arrived_at, base_symbol,
       if(base_at >= arrived_at - INTERVAL 10 MINUTE, base_id, NULL) AS base_tick_id,
       if(base_at >= arrived_at - INTERVAL 10 MINUTE, close / base_close, NULL) AS cross_rate
FROM used JOIN busiest ON symbol <> base_symbol
ASOF LEFT JOIN base ON arrived_at >= base_at
