WITH visits AS (
    SELECT DISTINCT contact_id, regexp_extract(metadata['target'], '^[^?#]*') AS page
    FROM email_events
    WHERE event_type = 'click' AND contact_id IS NOT NULL AND page <> ''
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS clickers FROM visits
)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS both_clickers,
       a.clickers AS a_clickers, b.clickers AS b_clickers,
       count(*) * (SELECT count(DISTINCT contact_id) FROM visits) / (a.clickers * b.clickers)
           AS lift
FROM counted a JOIN counted b ON a.contact_id = b.contact_id AND a.page < b.page
GROUP BY a.page, b.page, a.clickers, b.clickers
HAVING count(*) >= 3
