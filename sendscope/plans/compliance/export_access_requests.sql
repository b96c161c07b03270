WITH items AS (
    SELECT contact_id, 'email_events' AS place, campaign_id, event_date AS happened_at,
           NULL::INT AS list_position, metadata['target'] AS target, event_type AS detail
    FROM email_events
    UNION ALL
    SELECT contact_id, 'contacts', NULL, NULL, NULL, NULL, job_title FROM contacts
    UNION ALL
    SELECT contact_id, 'contact_updates', NULL, changed_at, NULL, NULL, job_title
    FROM contact_updates
    UNION ALL
    SELECT contact_id, 'feedbacks', campaign_id, NULL, NULL, NULL, feedbacks FROM feedbacks
    UNION ALL
    SELECT contact_id, 'issues', campaign_id, NULL, NULL, NULL,
           list_aggregate(complaint_type, 'string_agg', ',')
    FROM issues
    UNION ALL
    SELECT unnest(mailing_list), 'mailing_list', campaign_id, NULL,
           (generate_subscripts(mailing_list, 1) - 1)::INT, NULL, NULL
    FROM campaigns
)
SELECT * FROM items
WHERE contact_id IN (
    SELECT contact_id FROM issues
    WHERE list_contains([upper(trim(label, ' ')) FOR label IN complaint_type], 'GDPR')
)
