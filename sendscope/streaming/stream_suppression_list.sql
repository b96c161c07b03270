SELECT DISTINCT ON (contact_id)
       contact_id, event_type AS reason, campaign_id, event_date AS suppressed_at,
       count(DISTINCT event_id) OVER (PARTITION BY contact_id) AS signals
FROM email_events
WHERE event_type IN ('optout_click', 'spam') AND contact_id IS NOT NULL
ORDER BY event_date NULLS LAST, event_id
