SELECT 'HAS_BULK_DETAILS' AS edge_type, campaign_pk FROM campaign_bulks
UNION ALL SELECT 'HAS_SUBJECT_DETAILS', campaign_pk FROM campaign_subjects
UNION ALL SELECT 'HAS_TRIGGER_DETAILS', campaign_pk FROM campaign_triggers
