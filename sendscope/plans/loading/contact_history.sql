WITH records AS (
    SELECT *, false AS deleted FROM contacts
    UNION ALL BY NAME
    (SELECT DISTINCT ON (contact_id, changed_at) * FROM contact_updates ORDER BY update_id DESC)
),
states AS (
    SELECT *,
           CASE WHEN NOT deleted
                THEN json_array(prospect_id, department, job_title, source, device, opted_out)::TEXT
           END AS state
    FROM records
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST)
)
SELECT contact_id,
       (count(state) OVER in_time)::INT AS version_number,
       changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to,
       prospect_id, department, job_title, source, device, opted_out
FROM changes
WINDOW in_time AS (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT deleted
