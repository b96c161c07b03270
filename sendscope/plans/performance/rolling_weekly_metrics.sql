WITH dated AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date::DATE AS event_day
    FROM email_events
    WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL
),
calendar AS (
    SELECT campaign_id,
           min(event_day) + unnest(range(max(event_day) - min(event_day) + 1))::INT AS date
    FROM dated
    GROUP BY campaign_id
)
SELECT c.campaign_id, date,
       count(*) FILTER (event_type = 'sent') AS sent_7d,
       count(*) FILTER (event_type = 'delivered') AS delivered_7d,
       count(*) FILTER (event_type = 'html_open') AS opens_7d,
       count(*) FILTER (event_type = 'click') AS clicks_7d,
       count(DISTINCT contact_id) FILTER (event_type = 'click') AS clickers_7d,
       opens_7d / nullif(delivered_7d, 0) AS open_rate_7d
FROM calendar c
LEFT JOIN dated e ON e.campaign_id = c.campaign_id AND event_day BETWEEN date - 6 AND date
GROUP BY c.campaign_id, date
