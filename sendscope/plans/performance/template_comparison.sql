WITH reached AS (
    SELECT template, campaign_id, bool_or(event_type = 'click') AS clicked
    FROM email_events JOIN campaigns USING (campaign_id)
    WHERE template IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY template, campaign_id, contact_id
    HAVING bool_or(event_type = 'delivered')
),
templates AS (
    SELECT template, count(DISTINCT campaign_id) AS campaign_count, count(*) AS recipients,
           count(*) FILTER (clicked) AS clickers
    FROM reached
    GROUP BY template
),
compared AS (
    SELECT *,
           sum(recipients) OVER () - recipients AS other_recipients,
           sum(clickers) OVER () - clickers AS other_clickers,
           sum(clickers) OVER () / sum(recipients) OVER () AS pooled
    FROM templates
)
SELECT template, campaign_count, recipients, clickers,
       clickers / recipients AS click_rate,
       other_clickers / nullif(other_recipients, 0) AS others_rate,
       CASE WHEN other_recipients > 0 AND pooled NOT IN (0, 1)
            THEN (click_rate - others_rate)
                 / sqrt(pooled * (1 - pooled) * (1 / recipients + 1 / other_recipients))
       END AS z_score
FROM compared
