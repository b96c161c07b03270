SELECT s.event_id, s.campaign_id, s.contact_id, s.event_date AS sent_at,
       min(o.event_date) AS opted_out_at,
       (s.event_date::DATE - min(o.event_date)::DATE)::INT AS days_after,
       count(*) FILTER (o.campaign_id = s.campaign_id) > 0 AS same_campaign
FROM email_events s JOIN email_events o ON o.contact_id = s.contact_id
WHERE s.event_type = 'sent' AND o.event_type = 'optout_click' AND o.event_date < s.event_date
GROUP BY s.event_id, s.campaign_id, s.contact_id, s.event_date
