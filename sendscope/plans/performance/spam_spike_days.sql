WITH daily AS (
    SELECT campaign_id, event_date::DATE AS date,
           count(DISTINCT event_id) FILTER (event_type = 'spam') AS spam,
           count(DISTINCT event_id) FILTER (event_type = 'delivered') AS delivered
    FROM email_events
    WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.campaign_id, d.date, d.spam, d.delivered,
       d.spam / d.delivered AS spam_rate,
       sum(earlier.spam) / sum(earlier.delivered) AS baseline_rate
FROM daily d JOIN daily earlier ON earlier.date BETWEEN d.date - 28 AND d.date - 1
WHERE d.spam >= 2 AND d.delivered > 0
GROUP BY d.campaign_id, d.date, d.spam, d.delivered
HAVING d.spam * sum(earlier.delivered) > 3 * sum(earlier.spam) * d.delivered
