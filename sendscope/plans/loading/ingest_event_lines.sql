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
judged AS (
    SELECT *,
           if(json_type(body, '$.metadata.cta') = 'VARCHAR', body ->> '$.metadata.cta', NULL)
               AS cta,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN coalesce(event_id, '') = '' THEN 'no_id'
                WHEN campaign_id IS NULL OR contact_id IS NULL THEN 'bad_reference'
                WHEN event_date IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, event_id, campaign_id, contact_id, event_type, event_date, target, cta
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
