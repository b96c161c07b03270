WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
),
places AS (
    SELECT row, doc_id, place, content[place:place + 49] AS string
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)
),
repeats AS (
    SELECT row, place, hex(string[1:1]) AS digits,
           octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_later
    FROM places
),
covered AS (
    SELECT *, coalesce(bool_or(is_later) OVER (
               PARTITION BY row ORDER BY place ROWS 49 PRECEDING), false) AS removed
    FROM repeats
),
edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row ORDER BY place) AS opens
    FROM covered
),
totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
           string_agg(digits, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM edges GROUP BY row
)
SELECT doc_id, octet_length(content) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row)
