WITH known AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
),
sends AS (
    SELECT * FROM known WHERE event_type = 'sent'
),
assigned AS (
    SELECT DISTINCT ON (e.event_id) s.event_id AS send_id, e.event_type, e.event_date
    FROM known e JOIN sends s USING (campaign_id, contact_id)
    WHERE s.event_date <= e.event_date
    ORDER BY s.event_date DESC, s.event_id DESC
)
SELECT s.event_id, s.campaign_id, s.contact_id, s.event_date AS sent_at,
       count(*) FILTER (a.event_type = 'delivered') > 0 AS delivered,
       count(*) FILTER (a.event_type = 'spam') > 0 AS spam,
       count(*) FILTER (a.event_type = 'optout_click') > 0 AS opted_out,
       count(*) FILTER (a.event_type = 'html_open') AS opens,
       count(*) FILTER (a.event_type = 'click') AS click_count,
       min(a.event_date) FILTER (a.event_type = 'html_open') AS first_open_at,
       min(a.event_date) FILTER (a.event_type = 'click') AS first_click_at
FROM sends s LEFT JOIN assigned a ON a.send_id = s.event_id
GROUP BY ALL
