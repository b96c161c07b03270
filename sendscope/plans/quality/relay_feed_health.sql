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
           try_strptime(
               regexp_extract(body ->> '$.event_date', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
               '%Y-%m-%d %H:%M:%S'
           ) AS event_date
    FROM objects
),
checked AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN coalesce(event_id, '') = '' THEN 'no_id'
                WHEN campaign_id IS NULL OR contact_id IS NULL THEN 'bad_reference'
                WHEN event_date IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status,
           row_number() OVER (PARTITION BY status, event_id ORDER BY received_at) AS arrival
    FROM fields
)
SELECT received_at::DATE AS date,
       count(*) AS lines,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'no_id') AS no_id,
       count(*) FILTER (status = 'bad_reference') AS bad_reference,
       count(*) FILTER (status = 'bad_time') AS bad_time,
       count(*) FILTER (status = 'ok' AND received_at > event_date + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (status = 'ok' AND arrival > 1) AS resent
FROM checked
GROUP BY ALL
