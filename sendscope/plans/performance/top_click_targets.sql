WITH pages AS (
    SELECT campaign_id,
           regexp_extract(metadata['target'], '^[^?#]*') AS page,
           count(DISTINCT event_id) AS click_count,
           count(DISTINCT contact_id) AS clickers
    FROM email_events
    WHERE event_type = 'click' AND campaign_id IS NOT NULL AND page <> ''
    GROUP BY ALL
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY click_count DESC, page))::INT AS place,
       page, click_count, clickers,
       click_count / sum(click_count) OVER (PARTITION BY campaign_id) AS click_share
FROM pages
QUALIFY place <= 3
