WITH optouts AS (
    SELECT contact_id, min(event_date) AS first_optout_at, true AS found
    FROM email_events
    WHERE event_type = 'optout_click'
    GROUP BY contact_id
)
SELECT contact_id, prospect_id, department, job_title, source, device,
       coalesce(found, c.opted_out) AS opted_out,
       first_optout_at,
       found IS TRUE AND c.opted_out IS NOT TRUE AS changed
FROM contacts c LEFT JOIN optouts USING (contact_id)
