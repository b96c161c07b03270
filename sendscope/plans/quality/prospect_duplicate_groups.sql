-- The built-in edit distance counts bytes, so single-character edits are spelled out instead.
WITH RECURSIVE named AS (
    SELECT prospect_id, postcode, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS plain
    FROM prospects
    WHERE plain <> ''
),
cuts AS (
    SELECT *, unnest(range(length(plain))) AS cut FROM named
),
matches AS (
    SELECT DISTINCT a.prospect_id AS one, b.prospect_id AS other
    FROM cuts a JOIN named b USING (postcode)
    WHERE left(a.plain, cut) = left(b.plain, cut)
      AND substr(a.plain, cut + 2) IN (substr(b.plain, cut + 1), substr(b.plain, cut + 2))
),
links AS (
    SELECT one, other FROM matches UNION SELECT other, one FROM matches
),
reached AS (
    SELECT prospect_id, prospect_id AS kin FROM prospects
    UNION
    SELECT prospect_id, other FROM reached JOIN links ON one = kin
)
SELECT prospect_id, min(kin) AS master_id, count(*) OVER (PARTITION BY min(kin)) AS group_size
FROM reached
GROUP BY prospect_id
