WITH cleaned AS (
    SELECT campaign_id, contact_id,
           coalesce(list_contains(mailing_list, contact_id), false) AS listed,
           list_distinct(
               [nullif(upper(trim(label, ' ')), '') FOR label IN complaint_type]
           ) AS grounds
    FROM issues JOIN campaigns USING (campaign_id)
),
typed AS (
    SELECT *,
           unnest(if(len(grounds) > 0, grounds, ['UNSPECIFIED'])) AS complaint_type
    FROM cleaned
),
deliveries AS (
    SELECT campaign_id, count(DISTINCT event_id) AS volume
    FROM email_events
    WHERE event_type = 'delivered'
    GROUP BY campaign_id
)
SELECT campaign_id, complaint_type,
       count(*) AS complaints,
       count(DISTINCT contact_id) AS complainants,
       count(DISTINCT contact_id) FILTER (NOT listed) AS off_list_complainants,
       coalesce(volume, 0) AS delivered,
       1000 * count(*) / volume AS per_thousand
FROM typed LEFT JOIN deliveries USING (campaign_id)
GROUP BY campaign_id, complaint_type, volume
