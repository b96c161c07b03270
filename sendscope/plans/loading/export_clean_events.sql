WITH cleaned AS (
    SELECT event_id, campaign_id, contact_id, lower(trim(event_type, ' ')) AS event_type,
           event_date, metadata['target'] AS target
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT min(event_id) AS event_id, campaign_id, contact_id, event_type, event_date, target,
       strftime(event_date, '%Y-%m') AS event_month,
       count(DISTINCT event_id) AS fired
FROM cleaned
WHERE event_type IN ('sent', 'delivered', 'spam', 'html_open', 'optout_click', 'click')
GROUP BY campaign_id, contact_id, event_type, event_date, target
