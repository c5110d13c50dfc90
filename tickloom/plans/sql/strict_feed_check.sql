WITH records AS (
    SELECT DISTINCT topic, partition_id, record_offset,
           reason IS NOT NULL OR unknown_at_top IS NOT NULL OR unknown_in_prices IS NOT NULL AS refused
    FROM ${message_contents}
),
read_in_order AS (
    SELECT *, bool_or(refused) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS stopped
    FROM records
)
SELECT topic, partition_id,
       count(*) AS record_count,
       count(*) FILTER (refused) AS refused_count,
       min(record_offset) FILTER (refused) AS first_refused_offset,
       count(*) FILTER (NOT stopped) AS accepted_before
FROM read_in_order
GROUP BY topic, partition_id
