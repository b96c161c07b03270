SELECT DISTINCT event_id, campaign_id, contact_id, event_date AS sent_at
FROM email_events s
WHERE event_type = 'sent'
  AND campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
  AND NOT EXISTS (
      SELECT * FROM email_events d
      WHERE d.event_type = 'delivered'
        AND d.campaign_id = s.campaign_id AND d.contact_id = s.contact_id
        AND d.event_date BETWEEN s.event_date AND s.event_date + INTERVAL 60 MINUTES
  )
