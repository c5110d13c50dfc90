WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, CAST(generate_subscripts(parts, 1) - 1 AS INT) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines
    WHERE bare != ''
),
windows AS (
    SELECT doc_id, number, lead(number, 2) OVER down AS last,
           [bare, lead(bare) OVER down, lead(bare, 2) OVER down] AS content
    FROM filled
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last IS NOT NULL
),
repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
),
covered AS (SELECT DISTINCT doc_id, CAST(unnest(range(number, last + 1)) AS INT) AS number FROM repeats),
spans AS (
    SELECT doc_id, min(number) AS start, max(number) + 1 AS stop
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
),
cuts AS (
    SELECT doc_id, sum(stop - start) AS removed, list({'start': start, 'stop': stop} ORDER BY start) AS spans
    FROM spans
    GROUP BY doc_id
),
rests AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(len(string_split(documents.text, chr(10))), 0) AS n_lines,
       CAST(coalesce(removed, 0) AS BIGINT) AS n_removed_lines, coalesce(cuts.spans, []) AS removed_lines
FROM documents LEFT JOIN cuts USING (doc_id) LEFT JOIN rests USING (doc_id)
