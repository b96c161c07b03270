WITH objects AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_matches(payload, '^\s*\{') AND json_valid(payload)
                THEN payload END::JSON AS body
    FROM event_lines
),
fields AS (
    SELECT line_id, received_at, body,
           if(json_type(body, '$.event_id') = 'VARCHAR', body ->> '$.event_id', NULL) AS event_id,
           try_cast(regexp_extract(body -> '$.campaign_id', '^-?\d+$') AS BIGINT) AS campaign_id,
           try_cast(regexp_extract(body -> '$.contact_id', '^-?\d+$') AS BIGINT) AS contact_id,
           if(json_type(body, '$.event_type') = 'VARCHAR', body ->> '$.event_type', NULL)
               AS event_type,
           try_strptime(
               regexp_extract(body ->> '$.event_date', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
               '%Y-%m-%d %H:%M:%S'
           ) AS event_date,
           if(json_type(body, '$.metadata.target') = 'VARCHAR', body ->> '$.metadata.target', NULL)
               AS target
    FROM objects
),
winners AS (
    SELECT DISTINCT ON (event_id) event_id, campaign_id, contact_id, event_type, event_date, target
    FROM fields
    WHERE event_id <> ''
      AND campaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
    ORDER BY received_at DESC, line_id DESC
),
merged AS (
    SELECT event_id, contact_id, event_type, event_date FROM winners
    UNION
    SELECT event_id, contact_id, event_type, event_date
    FROM email_events ANTI JOIN winners USING (event_id)
),
deciding AS (
    SELECT DISTINCT ON (contact_id) * FROM contact_updates ORDER BY changed_at DESC, update_id DESC
),
items AS (
    SELECT 'contact' AS place, contact_id, job_title, device, opted_out
    FROM deciding WHERE NOT deleted
    UNION ALL BY NAME
    SELECT 'contact' AS place, contact_id, job_title, device, opted_out
    FROM contacts ANTI JOIN deciding USING (contact_id)
    UNION ALL BY NAME SELECT 'event' AS place, contact_id, event_type, event_date FROM merged
    UNION ALL BY NAME SELECT 'feedback' AS place, contact_id FROM feedbacks
    UNION ALL BY NAME SELECT 'issue' AS place, contact_id, complaint_type FROM issues
    UNION ALL BY NAME SELECT 'entry' AS place, unnest(mailing_list) AS contact_id FROM campaigns
)
SELECT contact_id, bool_or(place = 'contact') AS known, any_value(job_title) AS job_title,
       any_value(device) AS device,
       if(known AND bool_or(event_type = 'optout_click'), true, any_value(opted_out)) AS opted_out,
       count(*) FILTER (place = 'event') AS event_count,
       count(*) FILTER (event_type = 'click') AS click_count, max(event_date) AS last_event_at,
       count(*) FILTER (place = 'feedback') AS feedback_count,
       count(*) FILTER (place = 'issue') AS issue_count,
       count(*) FILTER (place = 'entry') AS list_entries
FROM items
GROUP BY contact_id
HAVING count(contact_id) FILTER (
    list_contains([upper(trim(label, ' ')) FOR label IN complaint_type], 'GDPR')) = 0
