WITH contents AS ${message_contents},
sightings AS (
    SELECT topic, arrived_at, false AS in_price_data, unnest(unknown_at_top) AS field_name FROM contents
    UNION ALL
    SELECT topic, arrived_at, true, unnest(unknown_in_prices) FROM contents
)
SELECT topic, in_price_data, field_name,
       count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sightings
GROUP BY topic, in_price_data, field_name
