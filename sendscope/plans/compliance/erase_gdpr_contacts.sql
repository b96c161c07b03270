WITH subjects AS (
    SELECT DISTINCT contact_id AS subject
    FROM issues
    WHERE list_contains([upper(trim(label, ' ')) FOR label IN complaint_type], 'GDPR')
),
items AS (
    SELECT 'contacts' AS found_in, contact_id FROM contacts
    UNION ALL SELECT 'email_events', contact_id FROM email_events
    UNION ALL SELECT 'feedbacks', contact_id FROM feedbacks
    UNION ALL SELECT 'issues', contact_id FROM issues
    UNION ALL SELECT 'mailing_list', unnest(mailing_list) FROM campaigns
),
places AS (
    SELECT unnest(['contacts', 'email_events', 'feedbacks', 'issues', 'mailing_list']) AS place
)
SELECT place,
       count(found_in) AS items_before,
       count(subject) AS items_removed,
       count(found_in) - count(subject) AS items_left,
       count(DISTINCT subject) AS subjects_found,
       0::BIGINT AS subjects_left
FROM places LEFT JOIN items ON found_in = place LEFT JOIN subjects ON subject = contact_id
GROUP BY place
