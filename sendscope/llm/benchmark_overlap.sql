WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL
        SELECT item_id, text, true FROM benchmark
    )
),
starts AS MATERIALIZED (
    SELECT row, id, is_item, start,
           list(word) OVER (
               PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT row, id, is_item, generate_subscripts(words, 1) AS start, unnest(words) AS word
        FROM worded
    )
),
windows AS (
    SELECT id AS item_id, len(ahead) AS size, ahead AS phrase
    FROM starts WHERE is_item AND (start = 1 OR size = 13)
),
stretches AS (
    SELECT row, start, size, ahead[:size] AS phrase
    FROM starts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT row, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (
        SELECT row, item_id, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (phrase, size)
    )
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (row)
WHERE NOT is_item
