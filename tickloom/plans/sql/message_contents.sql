-- Every broker record with what its payload holds. Objects may be nested up to three deep.
WITH cut AS (
    SELECT *, regexp_extract(
        payload,
        replace('^[ \t\r\n]*\{(?:TEXT|\{(?:TEXT|\{(?:TEXT)*\})*\})*\}', 'TEXT', '"(?:[^"\\]|\\.)*"|[^{}"]')
    ) AS head
    FROM tick_messages
),
objects AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, which standard JSON does not.
    SELECT * EXCLUDE (head),
           CASE WHEN json_valid(head)
                 AND NOT regexp_matches(regexp_replace(head, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN head END AS object
    FROM cut
),
top_fields AS (
    SELECT object, key, last(value ORDER BY id) AS value, last(type ORDER BY id) AS type
    FROM (SELECT DISTINCT object FROM objects), json_each(object)
    GROUP BY object, key
),
price_fields AS (
    SELECT object, field.key, TRY_CAST(last(field.value ORDER BY field.id) ->> '$' AS DOUBLE) AS number
    FROM (SELECT object, value AS prices FROM top_fields WHERE key = 'priceData' AND type = 'OBJECT'),
         json_each(prices) AS field
    GROUP BY object, field.key
),
texts AS (
    SELECT object,
           max(value ->> '$') FILTER (key = 'symbol' AND is_scalar) AS symbol,
           max(value ->> '$') FILTER (key = 'timestamp' AND is_scalar) AS tick_time,
           bool_or(key = 'priceData' AND type = 'OBJECT') AS has_price_data,
           list(key) FILTER (key NOT IN ('symbol', 'timestamp', 'priceData')) AS unknown_at_top
    FROM (SELECT *, type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AS is_scalar FROM top_fields)
    GROUP BY object
),
numbers AS (
    SELECT object,
           max(number) FILTER (key = 'open' AND isfinite(number)) AS open,
           max(number) FILTER (key = 'high' AND isfinite(number)) AS high,
           max(number) FILTER (key = 'low' AND isfinite(number)) AS low,
           max(number) FILTER (key = 'close' AND isfinite(number)) AS close,
           max(abs(number)) FILTER (key = 'volume' AND isfinite(number)) AS volume,
           list(key) FILTER (key NOT IN ('close', 'high', 'low', 'open', 'volume')) AS unknown_in_prices
    FROM price_fields
    GROUP BY object
)
SELECT *,
       time_bucket(INTERVAL 10 MINUTE, arrived_at) AS interval_start,
       CAST(CAST(CAST(open AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS open_units,
       CAST(CAST(CAST(close AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS close_units,
       CAST(CAST(CAST(volume AS VARCHAR) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS volume_units,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN NOT has_price_data THEN 'no_price_data'
            WHEN open IS NULL OR close IS NULL THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume' END AS reason
FROM objects LEFT JOIN texts USING (object) LEFT JOIN numbers USING (object)
