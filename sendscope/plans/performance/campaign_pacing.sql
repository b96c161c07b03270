WITH running_days AS (
    SELECT campaign_id, cost, start_date, end_date,
           unnest(range(end_date - start_date + 1))::INT + 1 AS day_number
    FROM campaigns
),
progress AS (
    SELECT d.campaign_id,
           start_date + day_number - 1 AS date,
           day_number,
           CASE WHEN isfinite(cost) AND cost >= 0
                THEN cost * day_number / (end_date - start_date + 1) END AS spend_to_date,
           count(DISTINCT contact_id) FILTER (event_type = 'delivered') AS reached_to_date,
           count(DISTINCT contact_id) FILTER (event_type = 'click') AS clickers_to_date
    FROM running_days d
    LEFT JOIN email_events e
           ON e.campaign_id = d.campaign_id AND e.event_date::DATE < start_date + day_number
    GROUP BY ALL
)
SELECT *, spend_to_date / nullif(clickers_to_date, 0) AS cost_per_clicker
FROM progress
