WITH first_clicks AS (
    SELECT contact_id, date_trunc('week', event_date)::DATE AS week_start,
           min(event_date) AS clicked_at
    FROM email_events
    WHERE event_type = 'click' AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT prospect_id, week_start, name, industry,
       count(*) AS clickers,
       list(clicked_at ORDER BY clicked_at)[3] AS qualified_at
FROM first_clicks JOIN contacts USING (contact_id) JOIN prospects USING (prospect_id)
GROUP BY prospect_id, week_start, name, industry
HAVING count(*) >= 3
