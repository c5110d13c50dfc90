WITH openings AS (
    SELECT symbol, saved_at,
           CAST(CAST(CAST(if(isfinite(total_volume), total_volume, NULL) AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS saved_units
    FROM volume_snapshots
    WHERE symbol IS NOT NULL AND saved_units IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC, total_volume DESC) = 1
),
used AS (FROM ${flat_ticks} WHERE symbol IS NOT NULL AND volume_units IS NOT NULL),
sums AS (
    SELECT symbol, saved_at, coalesce(saved_units, 0) AS opening,
           coalesce(sum(volume_units) FILTER (saved_at IS NULL OR arrived_at >= saved_at), 0) AS added
    FROM openings FULL JOIN used USING (symbol)
    GROUP BY ALL
)
SELECT symbol, saved_at, opening / 1e8 AS opening_volume, added / 1e8 AS added_volume,
       (opening + added) / 1e8 AS running_volume,
       CAST(row_number() OVER (ORDER BY opening + added DESC, symbol) AS INT) AS volume_rank
FROM sums
