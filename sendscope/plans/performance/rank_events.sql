SELECT event_id, campaign_id, contact_id, event_type, event_date,
       row_number() OVER (
           PARTITION BY event_type, campaign_id, contact_id
           ORDER BY event_date NULLS FIRST, event_id
       ) AS contact_rn
FROM email_events
