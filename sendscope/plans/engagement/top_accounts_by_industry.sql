WITH accounts AS (
    SELECT coalesce(nullif(lower(trim(p.industry, ' ')), ''), 'unknown') AS industry,
           prospect_id, name,
           count(DISTINCT c.contact_id) AS contact_count,
           count(DISTINCT e.contact_id) AS clickers,
           count(DISTINCT event_id) AS click_count
    FROM prospects p
    JOIN contacts c USING (prospect_id)
    LEFT JOIN email_events e ON e.contact_id = c.contact_id AND event_type = 'click'
    GROUP BY ALL
)
SELECT industry,
       (row_number() OVER (
           PARTITION BY industry ORDER BY clickers DESC, click_count DESC, prospect_id
       ))::INT AS place,
       prospect_id, name, contact_count, clickers, click_count,
       clickers / contact_count AS clicker_share
FROM accounts
WHERE clickers > 0
QUALIFY place <= 10
