WITH entries AS (
    SELECT campaign_id,
           unnest(range(len(mailing_list)))::INT AS list_position,
           unnest(mailing_list) AS contact_id
    FROM campaigns
),
send_days AS (
    SELECT DISTINCT campaign_id, event_date::DATE AS send_date
    FROM email_events
    WHERE event_type = 'sent' AND event_date IS NOT NULL
),
optouts AS (
    SELECT DISTINCT campaign_id, contact_id, event_date::DATE AS send_date, true AS found
    FROM email_events
    WHERE event_type = 'optout_click'
)
SELECT campaign_id, send_date, list_position, contact_id, found IS NOT NULL AS opted_out
FROM entries
JOIN send_days USING (campaign_id)
LEFT JOIN optouts USING (campaign_id, contact_id, send_date)
QUALIFY count(found) OVER (
    PARTITION BY campaign_id, send_date
    ORDER BY list_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
