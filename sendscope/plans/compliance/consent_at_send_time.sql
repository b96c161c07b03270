WITH classed AS (
    SELECT DISTINCT ON (event_id) campaign_id,
           CASE WHEN u.update_id IS NULL THEN c.opted_out ELSE u.opted_out END AS flag,
           CASE WHEN u.update_id IS NULL AND c.contact_id IS NULL THEN 'no_record'
                WHEN u.deleted THEN 'deleted'
                WHEN flag THEN 'opted_out'
                WHEN flag IS NULL THEN 'unclear'
                ELSE 'allowed' END AS class
    FROM email_events e
    LEFT JOIN contacts c ON c.contact_id = e.contact_id
    LEFT JOIN contact_updates u ON u.contact_id = e.contact_id AND u.changed_at <= e.event_date
    WHERE event_type = 'sent'
      AND campaign_id IS NOT NULL AND e.contact_id IS NOT NULL AND event_date IS NOT NULL
    ORDER BY u.changed_at DESC, u.update_id DESC
)
SELECT campaign_id,
       count(*) AS sends,
       count(*) FILTER (class = 'allowed') AS allowed,
       count(*) FILTER (class = 'opted_out') AS opted_out,
       count(*) FILTER (class = 'unclear') AS unclear,
       count(*) FILTER (class = 'deleted') AS deleted,
       count(*) FILTER (class = 'no_record') AS no_record
FROM classed
GROUP BY campaign_id
