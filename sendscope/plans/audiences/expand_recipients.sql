SELECT campaign_id,
       unnest(range(len(mailing_list)))::INT AS list_position,
       unnest(mailing_list) AS contact_id
FROM campaigns
