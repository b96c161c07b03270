WITH deciding AS (
    SELECT DISTINCT ON (contact_id) * FROM contact_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT contact_id, prospect_id, department, job_title, source, device, opted_out, changed_at
FROM deciding
WHERE NOT deleted
UNION ALL
SELECT *, NULL FROM contacts ANTI JOIN deciding USING (contact_id)
