WITH timed AS (
    SELECT DISTINCT event_id, contact_id, event_type, event_date
    FROM email_events
    WHERE contact_id IS NOT NULL AND event_date IS NOT NULL
),
engaged AS (
    SELECT contact_id, max(event_date) AS last_engaged_at
    FROM timed
    WHERE event_type IN ('html_open', 'click')
    GROUP BY contact_id
),
ignored AS (
    SELECT contact_id, count(*) AS ignored_sends, min(event_date) AS first_ignored_at,
           max(event_date) AS last_ignored_at, last_engaged_at
    FROM timed LEFT JOIN engaged USING (contact_id)
    WHERE event_type = 'sent' AND (last_engaged_at IS NULL OR event_date > last_engaged_at)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN EXISTS (
           SELECT * FROM timed t
           WHERE t.contact_id = i.contact_id AND event_type = 'delivered'
             AND event_date >= first_ignored_at
       ) THEN 'silent' ELSE 'undeliverable' END AS reason
FROM ignored i
WHERE ignored_sends >= 5
