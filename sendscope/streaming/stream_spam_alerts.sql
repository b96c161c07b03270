WITH windowed AS (
    SELECT event_id, campaign_id, event_type,
           date_trunc('hour', event_date) - to_hours(unnest(range(6))) AS window_start
    FROM email_events
    WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT campaign_id, window_start, window_start + INTERVAL 6 HOURS AS window_end,
       count(DISTINCT event_id) FILTER (event_type = 'spam') AS spam,
       count(DISTINCT event_id) FILTER (event_type = 'delivered') AS delivered
FROM windowed
GROUP BY campaign_id, window_start
HAVING spam >= 2 AND 20 * spam >= delivered
