WITH first_clicks AS (
    SELECT DISTINCT ON (campaign_id, contact_id) campaign_id, event_date
    FROM email_events
    WHERE event_type = 'click'
    ORDER BY event_date NULLS FIRST
)
SELECT event_date::DATE AS date, campaign_id, count(*) AS unique_clicks
FROM first_clicks
GROUP BY ALL
