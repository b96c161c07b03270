WITH entries AS (
    SELECT campaign_id,
           unnest(range(len(mailing_list)))::INT AS list_position,
           unnest(mailing_list) AS contact_id
    FROM campaigns
),
judged AS (
    SELECT campaign_id, list_position, e.contact_id,
           CASE WHEN c.contact_id IS NULL THEN 'unknown'
                WHEN row_number() OVER (
                    PARTITION BY campaign_id, e.contact_id ORDER BY list_position
                ) > 1 THEN 'repeat'
                WHEN opted_out OR e.contact_id IN (
                    SELECT contact_id FROM email_events WHERE event_type = 'optout_click'
                ) THEN 'opted_out'
                WHEN e.contact_id IN (
                    SELECT contact_id FROM email_events WHERE event_type = 'spam'
                    UNION
                    SELECT contact_id FROM issues
                ) THEN 'complained'
                ELSE 'keep' END AS verdict
    FROM entries e LEFT JOIN contacts c ON c.contact_id = e.contact_id
)
SELECT *,
       CASE WHEN verdict = 'keep'
            THEN row_number() OVER (PARTITION BY campaign_id, verdict ORDER BY list_position) - 1
       END::INT AS new_position
FROM judged
