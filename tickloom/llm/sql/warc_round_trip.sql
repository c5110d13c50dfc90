WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[place + 1:place + 5] AS INT) + 1]
           FOR place IN range(0, 160, 5)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, CAST(NULL AS VARCHAR) AS error
FROM payloads
