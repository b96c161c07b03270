WITH touches AS (
    SELECT DISTINCT event_id, campaign_id, prospect_id, event_date
    FROM email_events JOIN contacts USING (contact_id) JOIN prospects USING (prospect_id)
    WHERE event_type = 'click' AND campaign_id IS NOT NULL AND event_date IS NOT NULL
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY prospect_id ORDER BY event_date, event_id) AS place,
           count(*) OVER (PARTITION BY prospect_id) AS total
    FROM touches
)
SELECT campaign_id,
       count(DISTINCT prospect_id) AS companies,
       count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = total) AS last_touch,
       sum(1 / total) AS linear_credit
FROM placed
GROUP BY campaign_id
