WITH used AS (
    FROM ${flat_ticks}
    WHERE symbol IS NOT NULL AND open_units IS NOT NULL AND volume_units IS NOT NULL AND close_units > 0
),
scores AS (
    SELECT interval_start + INTERVAL 10 MINUTE AS window_end, symbol,
           unnest(['profit', 'volume']) AS pick_rule,
           unnest([sum(close_units - open_units) * 1000000000000 // count(*), sum(volume_units)]) AS score
    FROM used
    GROUP BY interval_start, symbol
),
picks AS (
    SELECT window_end, pick_rule, unnest([10, 60]) AS hold_minutes, first(symbol ORDER BY score DESC, symbol) AS symbol
    FROM scores
    GROUP BY window_end, pick_rule
)
SELECT picks.*,
       first(close_units ORDER BY arrived_at, tick_id) / 1e8 AS entry_price,
       last(close_units ORDER BY arrived_at, tick_id) / 1e8 AS exit_price,
       exit_price / entry_price - 1 AS forward_return
FROM picks
LEFT JOIN used
  ON used.symbol = picks.symbol AND arrived_at >= window_end AND arrived_at < window_end + to_minutes(hold_minutes)
GROUP BY window_end, pick_rule, hold_minutes, picks.symbol
