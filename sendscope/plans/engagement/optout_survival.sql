WITH mailed AS (
    SELECT contact_id, min(event_date) AS first_sent_at
    FROM email_events
    WHERE event_type = 'sent' AND event_date IS NOT NULL
    GROUP BY contact_id
),
spans AS (
    SELECT coalesce(nullif(lower(trim(c.source, ' ')), ''), 'unknown') AS source,
           min(event_date) FILTER (
               event_type = 'optout_click' AND event_date >= first_sent_at
           ) AS left_at,
           (coalesce(left_at, max(event_date))::DATE - first_sent_at::DATE)::INT AS duration_days
    FROM contacts c JOIN mailed USING (contact_id) JOIN email_events USING (contact_id)
    GROUP BY contact_id, c.source, first_sent_at
),
steps AS (
    SELECT source, duration_days,
           (SELECT count(*) FROM spans longer
            WHERE longer.source = s.source AND longer.duration_days >= s.duration_days) AS at_risk,
           count(*) AS optouts
    FROM spans s
    WHERE left_at IS NOT NULL
    GROUP BY source, duration_days
)
SELECT *,
       product(1 - optouts / at_risk) OVER (PARTITION BY source ORDER BY duration_days) AS survival
FROM steps
