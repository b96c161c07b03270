WITH known AS (
    SELECT DISTINCT event_id, campaign_id, contact_id, event_type, event_date,
           metadata['target'] AS target
    FROM email_events
    WHERE campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
),
scanned AS (
    SELECT c.event_id
    FROM known d JOIN known c USING (campaign_id, contact_id)
    WHERE d.event_type = 'delivered' AND c.event_type = 'click'
      AND c.event_date BETWEEN d.event_date AND d.event_date + INTERVAL 60 SECONDS
    QUALIFY count(DISTINCT c.target) OVER (PARTITION BY d.event_id) >= 3
),
clicks AS (
    SELECT *, event_id NOT IN (SELECT event_id FROM scanned) AS is_human
    FROM known
    WHERE event_type = 'click'
)
SELECT campaign_id,
       count(*) AS click_count,
       count(*) FILTER (is_human) AS human_clicks,
       count(DISTINCT contact_id) AS clickers,
       count(DISTINCT contact_id) FILTER (is_human) AS human_clickers,
       count(*) FILTER (NOT is_human) / count(*) AS scanner_share
FROM clicks
GROUP BY campaign_id
