WITH occurrences AS (
    SELECT campaign_id, unnest(regexp_extract_all(lower(feedbacks), '[\p{L}\p{Nd}]{3,}')) AS word
    FROM (SELECT DISTINCT * FROM feedbacks)
    WHERE campaign_id IS NOT NULL
),
weighted AS (
    SELECT campaign_id, word,
           count(*) AS uses,
           count(*) OVER (PARTITION BY word) AS campaign_count,
           uses * ln((SELECT count(DISTINCT campaign_id) FROM occurrences) / campaign_count)
               AS weight
    FROM occurrences
    GROUP BY campaign_id, word
)
SELECT campaign_id,
       (row_number() OVER (
           PARTITION BY campaign_id ORDER BY round(weight, 9) DESC, word
       ))::INT AS place,
       word, uses, campaign_count, weight
FROM weighted
QUALIFY place <= 5
