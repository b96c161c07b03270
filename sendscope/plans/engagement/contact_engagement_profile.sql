WITH profiles AS (
    SELECT contact_id,
           count(DISTINCT event_id) FILTER (event_type = 'sent') AS sent,
           count(DISTINCT event_id) FILTER (event_type = 'html_open') AS opens,
           count(DISTINCT event_id) FILTER (event_type = 'click') AS click_count,
           count(DISTINCT campaign_id) FILTER (event_type = 'click') AS campaigns_clicked,
           max(event_date) FILTER (event_type IN ('html_open', 'click')) AS last_engaged_at
    FROM contacts LEFT JOIN email_events USING (contact_id)
    GROUP BY contact_id
)
SELECT *,
       (DATE '2024-12-31' - last_engaged_at::DATE)::INT AS idle_days,
       rank() OVER (ORDER BY click_count DESC, opens DESC) AS engagement_rank,
       (1 + 10 * (engagement_rank - 1) // count(*) OVER ())::INT AS decile
FROM profiles
