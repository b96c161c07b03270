WITH records AS (
    SELECT *, false AS deleted FROM contacts
    UNION ALL BY NAME
    (SELECT DISTINCT ON (contact_id, changed_at) * FROM contact_updates ORDER BY update_id DESC)
),
states AS (
    SELECT date_trunc('month', changed_at)::DATE AS month,
           CASE WHEN deleted THEN 'absent' WHEN opted_out THEN 'out' ELSE 'in' END AS state,
           lag(state, 1, 'absent') OVER in_time AS earlier,
           lead(date_trunc('month', changed_at)::DATE) OVER in_time AS next_month
    FROM records
    WINDOW in_time AS (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST)
),
moves AS (
    SELECT month,
           count(*) FILTER (earlier = 'absent') AS joined,
           count(*) FILTER (earlier = 'out') AS opted_in,
           count(*) FILTER (state = 'out') AS opted_out,
           count(*) FILTER (state = 'absent') AS deleted
    FROM states
    WHERE month IS NOT NULL AND (state = 'in') <> (earlier = 'in')
    GROUP BY month
)
SELECT *,
       (SELECT count(*) FROM states s
        WHERE state = 'in' AND (s.month > m.month OR s.next_month <= m.month) IS NOT TRUE)
           AS mailable
FROM moves m
