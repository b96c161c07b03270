WITH described AS (
    SELECT DISTINCT event_id, e.contact_id, event_type,
           coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown') AS industry,
           coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS department,
           coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device
    FROM email_events e
    LEFT JOIN contacts USING (contact_id)
    LEFT JOIN prospects USING (prospect_id)
    WHERE event_type IN ('delivered', 'html_open', 'click')
)
SELECT industry, department, device,
       count(*) FILTER (event_type = 'delivered') AS delivered,
       count(*) FILTER (event_type = 'html_open') AS opens,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(DISTINCT contact_id) FILTER (event_type = 'click') AS clickers,
       click_count / nullif(delivered, 0) AS click_rate
FROM described
GROUP BY CUBE (industry, department, device)
HAVING count(*) > 0
