SELECT d.event_id, campaign_id, contact_id, d.event_date AS delivered_at,
       count(DISTINCT c.event_id) AS click_count,
       count(DISTINCT c.metadata['target']) AS target_count,
       max(c.event_date) AS last_click_at
FROM email_events d JOIN email_events c USING (campaign_id, contact_id)
WHERE d.event_type = 'delivered' AND c.event_type = 'click'
  AND c.event_date BETWEEN d.event_date AND d.event_date + INTERVAL 60 SECONDS
GROUP BY ALL
HAVING target_count >= 3
