WITH distinct_events AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type FROM email_events
),
totals AS (
    SELECT campaign_id,
           count(*) FILTER (event_type = 'sent') AS sent,
           count(*) FILTER (event_type = 'delivered') AS delivered,
           count(*) FILTER (event_type = 'html_open') AS opens,
           count(*) FILTER (event_type = 'click') AS click_count,
           count(*) FILTER (event_type = 'optout_click') AS optouts,
           count(*) FILTER (event_type = 'spam') AS spam,
           count(DISTINCT contact_id) FILTER (event_type = 'html_open') AS openers,
           count(DISTINCT contact_id) FILTER (event_type = 'click') AS clickers
    FROM campaigns LEFT JOIN distinct_events USING (campaign_id)
    GROUP BY campaign_id
)
SELECT campaign_id,
       coalesce(len(list_distinct(mailing_list)), 0) AS list_size,
       sent, delivered, opens, click_count, optouts, spam, openers, clickers,
       delivered / nullif(sent, 0) AS delivery_rate,
       clickers / nullif(openers, 0) AS click_to_open,
       if(isfinite(cost) AND cost >= 0, cost, NULL) / nullif(clickers, 0) AS cost_per_clicker
FROM campaigns JOIN totals USING (campaign_id)
