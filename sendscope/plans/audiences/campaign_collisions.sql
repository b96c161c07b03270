WITH running_days AS (
    SELECT campaign_id, start_date + unnest(range(end_date - start_date + 1))::INT AS date
    FROM campaigns
),
members AS (
    SELECT campaign_id, unnest(list_distinct(mailing_list)) AS contact_id FROM campaigns
),
collisions AS (
    SELECT contact_id, date, list(campaign_id) AS covering,
           date - (row_number() OVER (PARTITION BY contact_id ORDER BY date))::INT AS run
    FROM running_days JOIN members USING (campaign_id)
    GROUP BY contact_id, date
    HAVING count(*) >= 2
)
SELECT contact_id, min(date) AS first_day, max(date) AS last_day,
       max(len(covering)) AS peak_campaigns,
       len(list_distinct(flatten(list(covering)))) AS campaign_count
FROM collisions
GROUP BY contact_id, run
