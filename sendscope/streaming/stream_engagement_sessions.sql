WITH engagements AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date
    FROM email_events
    WHERE event_type IN ('html_open', 'click') AND contact_id IS NOT NULL AND event_date IS NOT NULL
),
gaps AS (
    SELECT *,
           event_date - lag(event_date) OVER (PARTITION BY contact_id ORDER BY event_date) AS gap
    FROM engagements
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTES)
               OVER (PARTITION BY contact_id ORDER BY event_date) AS session_number
    FROM gaps
)
SELECT contact_id, min(event_date) AS session_start, max(event_date) AS session_end,
       count(*) FILTER (event_type = 'html_open') AS opens,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(DISTINCT campaign_id) AS campaign_count
FROM numbered
GROUP BY contact_id, session_number
