WITH recipients AS (
    SELECT campaign_id, list(coalesce(event_type, '')) AS seen
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY campaign_id, contact_id
),
faults AS (
    SELECT campaign_id,
           ['delivered' IN seen AND 'sent' NOT IN seen,
            'spam' IN seen AND 'delivered' NOT IN seen,
            'html_open' IN seen AND 'delivered' NOT IN seen,
            'click' IN seen AND 'html_open' NOT IN seen,
            'optout_click' IN seen AND 'html_open' NOT IN seen] AS fault
    FROM recipients
)
SELECT campaign_id,
       count(*) AS contact_count,
       count(*) FILTER (fault[1]) AS delivered_unsent,
       count(*) FILTER (fault[2]) AS spam_undelivered,
       count(*) FILTER (fault[3]) AS opened_undelivered,
       count(*) FILTER (fault[4]) AS clicked_unopened,
       count(*) FILTER (fault[5]) AS optout_unopened,
       count(*) FILTER (NOT list_bool_or(fault)) AS consistent
FROM faults
GROUP BY campaign_id
