WITH own AS (
    SELECT prospect_id, event_type, event_date FROM email_events JOIN contacts USING (contact_id)
),
sends AS (
    SELECT prospect_id, min(event_date) AS mailed_at FROM own WHERE event_type = 'sent' GROUP BY ALL
),
clicks AS (
    SELECT prospect_id, min(event_date) AS engaged_at
    FROM own JOIN sends USING (prospect_id)
    WHERE event_type = 'click' AND event_date >= mailed_at
    GROUP BY ALL
),
wins AS (
    SELECT prospect_id, min(closed_at) AS won_at
    FROM deals JOIN clicks USING (prospect_id)
    WHERE closed_at > engaged_at
    GROUP BY ALL
)
SELECT coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown') AS industry,
       count(*) AS companies, count(mailed_at) AS mailed, count(engaged_at) AS engaged,
       count(won_at) AS won, won / nullif(mailed, 0) AS win_rate,
       median(won_at::DATE - mailed_at::DATE) AS median_days_to_win
FROM prospects
LEFT JOIN sends USING (prospect_id)
LEFT JOIN clicks USING (prospect_id)
LEFT JOIN wins USING (prospect_id)
GROUP BY 1
