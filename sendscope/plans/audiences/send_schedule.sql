WITH running_days AS (
    SELECT campaign_id, start_date + unnest(range(end_date - start_date + 1))::INT AS send_date
    FROM campaigns
),
entries AS (
    SELECT campaign_id,
           unnest(range(len(mailing_list)))::INT AS list_position,
           unnest(mailing_list) AS contact_id
    FROM campaigns
)
SELECT campaign_id, send_date, list_position, contact_id
FROM running_days JOIN entries USING (campaign_id)
