WITH partitions AS (
    SELECT topic, date_trunc('minute', arrived_at) AS batch_start, partition_id,
           count(*) AS row_count, sum(strlen(payload)) AS bytes
    FROM tick_messages
    GROUP BY ALL
),
batches AS (
    SELECT topic, unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 1 MINUTE)) AS batch_start
    FROM partitions
    GROUP BY topic
)
SELECT topic, batch_start,
       CAST(coalesce(sum(row_count), 0) AS BIGINT) AS message_count,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS payload_bytes,
       count(partition_id) AS partition_count,
       coalesce(max(row_count), 0) AS busiest_partition_rows
FROM batches LEFT JOIN partitions USING (topic, batch_start)
GROUP BY topic, batch_start
