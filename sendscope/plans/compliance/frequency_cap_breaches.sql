WITH mailed AS (
    SELECT DISTINCT event_id, contact_id, event_date FROM email_events WHERE event_type = 'sent'
),
loads AS (
    SELECT s.contact_id, s.event_date, count(*) AS recent
    FROM mailed s JOIN mailed e USING (contact_id)
    WHERE e.event_date <= s.event_date AND e.event_date > s.event_date - INTERVAL 168 HOURS
    GROUP BY s.event_id, s.contact_id, s.event_date
)
SELECT contact_id,
       count(*) AS sends,
       count(*) FILTER (recent > 3) AS breaches,
       min(event_date) FILTER (recent > 3) AS first_breach_at,
       max(recent) AS peak_load,
       first(event_date ORDER BY recent DESC, event_date) AS peak_at
FROM loads
GROUP BY contact_id
HAVING breaches > 0
