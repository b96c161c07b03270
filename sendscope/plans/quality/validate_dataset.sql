WITH member_faults AS (
    SELECT DISTINCT campaign_id
    FROM (SELECT campaign_id, unnest(mailing_list) AS contact_id FROM campaigns)
    ANTI JOIN contacts USING (contact_id)
),
checks AS (
    SELECT 'prospect_size' AS checked, employees BETWEEN 100 AND 100000 AS passes FROM prospects
    UNION ALL
    SELECT 'contact_prospect', prospect_id IN (SELECT prospect_id FROM prospects) FROM contacts
    UNION ALL
    SELECT 'campaign_dates', end_date - start_date BETWEEN 10 AND 90 FROM campaigns
    UNION ALL
    SELECT 'campaign_cost', abs(cost - 4.2::DOUBLE * len(mailing_list)) <= 0.005 FROM campaigns
    UNION ALL
    SELECT 'campaign_list',
           len(mailing_list) > 0 AND len(list_distinct(mailing_list)) = len(mailing_list)
           AND campaign_id NOT IN (SELECT campaign_id FROM member_faults)
    FROM campaigns
    UNION ALL
    SELECT 'event_unique', count(*) OVER (PARTITION BY event_id) = 1 FROM email_events
    UNION ALL
    SELECT 'event_known_type',
           event_type IN ('sent', 'delivered', 'spam', 'html_open', 'optout_click', 'click')
    FROM email_events
    UNION ALL
    SELECT 'event_in_campaign', event_date::DATE BETWEEN start_date AND end_date
    FROM email_events LEFT JOIN campaigns USING (campaign_id)
    UNION ALL
    SELECT name,
           campaign_id IN (SELECT campaign_id FROM campaigns)
           AND contact_id IN (SELECT contact_id FROM contacts)
    FROM (
        SELECT 'event_references' AS name, campaign_id, contact_id FROM email_events
        UNION ALL SELECT 'feedback_references', campaign_id, contact_id FROM feedbacks
        UNION ALL SELECT 'issue_references', campaign_id, contact_id FROM issues
    )
),
rules AS (
    SELECT unnest([
        'prospect_size', 'contact_prospect', 'campaign_dates', 'campaign_cost', 'campaign_list',
        'event_unique', 'event_known_type', 'event_in_campaign',
        'event_references', 'feedback_references', 'issue_references'
    ]) AS rule
)
SELECT rule,
       count(checked) AS rows_checked,
       count(checked) FILTER (passes IS NOT TRUE) AS rows_failed
FROM rules LEFT JOIN checks ON checked = rule
GROUP BY rule
