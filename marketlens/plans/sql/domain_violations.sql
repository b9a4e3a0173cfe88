SELECT 'campaigns' AS table_name, campaign_pk AS row_id, 'campaign_type' AS column_name, campaign_type AS value
FROM campaign_table WHERE campaign_type NOT IN ('bulk', 'trigger', 'transactional') OR length(campaign_type) > 52
UNION ALL SELECT 'campaigns', campaign_pk, 'channel', channel FROM campaign_table WHERE length(channel) > 48
UNION ALL SELECT 'messages', id, 'message_type', message_type FROM message_templates WHERE length(message_type) > 52
UNION ALL SELECT 'messages', id, 'channel', channel FROM message_templates WHERE length(channel) > 48
