SELECT event_date::DATE AS date,
       campaign_id,
       count(*) FILTER (event_type = 'delivered') AS total_delivered,
       count(*) FILTER (event_type = 'sent') AS total_sent,
       count(*) FILTER (event_type = 'html_open') AS total_opens,
       count(*) FILTER (event_type = 'click') AS total_clicks,
       count(*) FILTER (event_type = 'optout_click') AS total_optouts,
       count(*) FILTER (event_type = 'spam') AS total_spam
FROM email_events
GROUP BY ALL
