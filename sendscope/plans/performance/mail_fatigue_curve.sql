WITH known AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
),
nearby AS (
    SELECT s.event_id, e.event_type,
           e.event_date < s.event_date AS is_earlier,
           e.event_date >= s.event_date AND e.campaign_id = s.campaign_id AS is_response
    FROM known s JOIN known e USING (contact_id)
    WHERE s.event_type = 'sent'
      AND e.event_date BETWEEN s.event_date - INTERVAL 168 HOURS
                           AND s.event_date + INTERVAL 24 HOURS
),
per_send AS (
    SELECT least(count(*) FILTER (is_earlier AND event_type = 'sent'), 10)::INT AS prior_sends,
           bool_or(is_response AND event_type = 'html_open') AS was_opened,
           bool_or(is_response AND event_type = 'optout_click') AS was_left
    FROM nearby
    GROUP BY event_id
)
SELECT prior_sends,
       count(*) AS sends,
       count(*) FILTER (was_opened) AS opened,
       count(*) FILTER (was_left) AS opted_out,
       opened / sends AS open_rate,
       opted_out / sends AS optout_rate
FROM per_send
GROUP BY prior_sends
