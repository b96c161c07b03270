WITH used AS (SELECT DISTINCT * FROM deals WHERE isfinite(amount) AND amount >= 0),
touches AS (
    SELECT DISTINCT deal_id, campaign_id
    FROM email_events
    JOIN campaigns USING (campaign_id)
    JOIN contacts USING (contact_id)
    JOIN used USING (prospect_id)
    WHERE event_type = 'click' AND event_date < closed_at
),
shares AS (
    SELECT campaign_id AS credited, prospect_id,
           amount / count(*) OVER (PARTITION BY deal_id) AS share
    FROM used LEFT JOIN touches USING (deal_id)
)
SELECT campaign_id, any_value(cost) AS cost, count(share) AS deal_count,
       count(DISTINCT prospect_id) AS companies, coalesce(sum(share), 0) AS attributed_amount,
       attributed_amount / any_value(cost) FILTER (isfinite(cost) AND cost > 0) AS return_on_spend
FROM (SELECT campaign_id, cost FROM campaigns UNION ALL SELECT NULL, NULL)
LEFT JOIN shares ON credited IS NOT DISTINCT FROM campaign_id
GROUP BY campaign_id
