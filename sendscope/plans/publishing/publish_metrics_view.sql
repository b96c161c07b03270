WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY event_type, campaign_id, contact_id ORDER BY event_date NULLS FIRST
           ) = 1 AS is_first
    FROM email_events
)
SELECT event_date::DATE AS date,
       count(*) FILTER (event_type = 'click' AND is_first) AS unique_clicks,
       count(*) FILTER (event_type = 'delivered') AS total_delivered,
       count(*) FILTER (event_type = 'sent') AS total_sent,
       count(*) FILTER (event_type = 'html_open') AS total_opens,
       count(*) FILTER (event_type = 'click') AS total_clicks,
       count(*) FILTER (event_type = 'optout_click') AS total_optouts,
       count(*) FILTER (event_type = 'spam') AS total_spam
FROM numbered
GROUP BY event_date::DATE, campaign_id
