WITH clicks AS (
    SELECT DISTINCT event_id,
           date_trunc('month', event_date)::DATE AS click_month,
           coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device,
           coalesce(metadata['cta'], '') AS cta
    FROM email_events LEFT JOIN contacts USING (contact_id)
    WHERE event_type = 'click' AND event_date IS NOT NULL
)
SELECT click_month, device,
       count(*) FILTER (cta = 'text') AS text_clicks,
       count(*) FILTER (cta = 'link') AS link_clicks,
       count(*) FILTER (cta = 'image') AS image_clicks,
       count(*) FILTER (cta = 'video') AS video_clicks,
       count(*) FILTER (cta = 'button') AS button_clicks,
       count(*) FILTER (cta NOT IN ('text', 'link', 'image', 'video', 'button')) AS other_clicks
FROM clicks
GROUP BY ALL
