WITH reached AS (
    SELECT campaign_id, subject_line, bool_or(event_type = 'html_open') AS opened
    FROM email_events JOIN campaigns USING (campaign_id)
    WHERE contact_id IS NOT NULL
    GROUP BY campaign_id, subject_line, contact_id
    HAVING bool_or(event_type = 'delivered')
),
worded AS (
    SELECT campaign_id, opened,
           unnest(list_distinct(regexp_extract_all(lower(subject_line), '[\p{L}\p{Nd}]+'))) AS word
    FROM reached
)
SELECT word,
       count(DISTINCT campaign_id) AS campaign_count,
       count(*) AS recipients,
       count(*) FILTER (opened) AS openers,
       openers / recipients AS open_rate,
       open_rate / (SELECT nullif(avg(opened::INT), 0) FROM reached) AS lift
FROM worded
GROUP BY word
HAVING campaign_count >= 2
