WITH RECURSIVE entries AS (
    SELECT campaign_id, start_date, end_date, unnest(mailing_list) AS contact_id,
           (generate_subscripts(mailing_list, 1) - 1)::INT AS list_position
    FROM campaigns
),
planned AS MATERIALIZED (
    SELECT *, row_number() OVER (
               PARTITION BY contact_id ORDER BY send_date, campaign_id, list_position) AS turn
    FROM (
        SELECT campaign_id, list_position, contact_id,
               unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS send_date
        FROM entries WHERE contact_id IS NOT NULL
    )
),
kept(contact_id, turn, recent) AS (
    SELECT contact_id, turn, [send_date] FROM planned WHERE turn = 1
    UNION ALL
    SELECT contact_id, min(planned.turn), list_prepend(min(send_date), recent[:2])
    FROM kept JOIN planned USING (contact_id)
    WHERE planned.turn > kept.turn AND coalesce(send_date - recent[3] >= 7, true)
    GROUP BY contact_id, recent
)
SELECT campaign_id, send_date, list_position, contact_id
FROM planned SEMI JOIN kept USING (contact_id, turn)
