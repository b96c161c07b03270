WITH sent_to AS (
    SELECT campaign_id, list(DISTINCT contact_id) AS people
    FROM email_events
    WHERE event_type = 'sent' AND campaign_id IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY campaign_id
)
SELECT campaign_id,
       c.campaign_id IS NOT NULL AS known_campaign,
       coalesce(len(list_distinct(mailing_list)), 0) AS listed,
       coalesce(len(people), 0) AS mailed,
       coalesce(len(list_intersect(people, mailing_list)), 0) AS listed_and_mailed,
       listed - listed_and_mailed AS listed_only,
       mailed - listed_and_mailed AS mailed_only,
       listed_and_mailed / nullif(listed, 0) AS coverage
FROM campaigns c FULL JOIN sent_to USING (campaign_id)
