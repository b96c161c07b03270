WITH sends AS (
    SELECT s.event_date, epoch_us(min(o.event_date)) - epoch_us(s.event_date) AS delay_micros
    FROM email_events s
    LEFT JOIN email_events o
           ON o.campaign_id = s.campaign_id AND o.contact_id = s.contact_id
          AND o.event_type = 'html_open'
          AND o.event_date BETWEEN s.event_date AND s.event_date + INTERVAL 24 HOURS
    WHERE s.event_type = 'sent'
      AND s.campaign_id IS NOT NULL AND s.contact_id IS NOT NULL AND s.event_date IS NOT NULL
    GROUP BY s.event_id, s.event_date
)
SELECT isodow(event_date)::INT AS send_weekday,
       hour(event_date)::INT AS send_hour,
       count(*) AS sends,
       count(delay_micros) AS opened,
       count(delay_micros) / count(*) AS open_rate,
       median(delay_micros / 1e6) AS median_delay_seconds
FROM sends
GROUP BY ALL
