WITH cohorts AS (
    SELECT contact_id, date_trunc('month', min(event_date))::DATE AS cohort_month
    FROM email_events
    WHERE event_type = 'sent' AND contact_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY contact_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, event_date::DATE)::INT AS months_since,
       cohort_size,
       count(DISTINCT contact_id) AS active_contacts,
       active_contacts / cohort_size AS retention
FROM email_events JOIN cohorts USING (contact_id) JOIN sizes USING (cohort_month)
WHERE event_type IN ('html_open', 'click') AND event_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
