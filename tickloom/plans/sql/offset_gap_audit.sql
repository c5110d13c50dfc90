SELECT topic, partition_id,
       lag(record_offset) OVER offsets + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER offsets - 1 AS missing_count,
       lag(arrived_at) OVER offsets AS arrived_before,
       arrived_at AS arrived_after
FROM (SELECT DISTINCT topic, partition_id, record_offset, arrived_at FROM tick_messages)
WINDOW offsets AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
