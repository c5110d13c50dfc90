SELECT topic, partition_id, record_offset, arrived_at, payload, reason
FROM ${message_contents}
WHERE reason IS NOT NULL
