WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT campaign_id, unnest(list_distinct(mailing_list)) AS contact_id FROM campaigns)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS size_a, b.size AS size_b,
       count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) / least(a.size, b.size) AS containment
FROM members a JOIN members b ON a.contact_id = b.contact_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.size, b.size
