WITH known AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
),
sends AS (
    SELECT * FROM known WHERE event_type = 'sent'
),
assigned AS (
    SELECT DISTINCT ON (e.event_id) s.event_id AS send_id, e.event_type
    FROM known e JOIN sends s USING (campaign_id, contact_id)
    WHERE s.event_date <= e.event_date
    ORDER BY s.event_date DESC, s.event_id DESC
),
emails AS (
    SELECT s.campaign_id,
           count(*) FILTER (a.event_type = 'delivered') > 0 AS delivered,
           count(*) FILTER (a.event_type = 'spam') > 0 AS spam,
           count(*) FILTER (a.event_type = 'html_open') > 0 AS opened,
           count(*) FILTER (a.event_type = 'optout_click') > 0 AS opted_out,
           count(*) FILTER (a.event_type = 'click') > 0 AS clicked
    FROM sends s LEFT JOIN assigned a ON a.send_id = s.event_id
    GROUP BY s.event_id, s.campaign_id
)
SELECT campaign_id,
       count(*) AS emails,
       avg(delivered::INT) AS delivered_rate,
       avg(spam::INT) FILTER (delivered) AS spam_rate,
       avg(opened::INT) FILTER (delivered AND NOT spam) AS opened_rate,
       avg(opted_out::INT) FILTER (delivered AND NOT spam AND opened) AS opted_out_rate,
       avg(clicked::INT) FILTER (delivered AND NOT spam AND opened AND NOT opted_out)
           AS clicked_rate
FROM emails
GROUP BY campaign_id
