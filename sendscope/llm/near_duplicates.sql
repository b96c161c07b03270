WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT row, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT row, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM worded)
    WINDOW ahead AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY start = 1 OR count(*) OVER ahead = 5
),
members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row AS a, b.row AS b
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.row <> b.row
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(row, doc_id) AS (
    SELECT row, doc_id FROM worded
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = row
),
classes AS (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM worded
JOIN classes USING (row)
LEFT JOIN (SELECT DISTINCT row, size FROM members) USING (row)
