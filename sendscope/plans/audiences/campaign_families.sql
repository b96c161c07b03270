WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT campaign_id, unnest(list_distinct(mailing_list)) AS contact_id FROM campaigns)
),
links AS (
    SELECT a.campaign_id AS one, b.campaign_id AS other
    FROM members a JOIN members b USING (contact_id)
    GROUP BY a.campaign_id, b.campaign_id, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)
),
reached AS (
    SELECT campaign_id, campaign_id AS kin FROM campaigns
    UNION
    SELECT campaign_id, other FROM reached JOIN links ON one = kin
),
placed AS (
    SELECT campaign_id, min(kin) AS family_id FROM reached GROUP BY campaign_id
),
families AS (
    SELECT family_id,
           count(DISTINCT campaign_id) AS family_size,
           count(DISTINCT contact_id) AS family_reach
    FROM placed LEFT JOIN members USING (campaign_id)
    GROUP BY family_id
)
SELECT campaign_id, family_id, family_size, family_reach
FROM placed JOIN families USING (family_id)
