SELECT event_id, campaign_id, contact_id, event_type, event_date,
       cardinality(metadata)::INT AS metadata_size,
       metadata['target'] AS target,
       metadata['cta'] AS cta
FROM email_events
