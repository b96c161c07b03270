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
)
SELECT *, if(event_id IN (SELECT event_id FROM email_events), 'replaced', 'inserted') AS action
FROM winners
UNION
SELECT event_id, campaign_id, contact_id, event_type, event_date, metadata['target'], 'kept'
FROM email_events ANTI JOIN winners USING (event_id)
