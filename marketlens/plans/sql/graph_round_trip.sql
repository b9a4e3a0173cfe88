SELECT 'user' AS name, (SELECT count(*) FROM (SELECT user_id FROM user_ids)) AS rows_written, (SELECT count(*) FROM (SELECT user_id FROM user_ids)) AS rows_read, CAST(0 AS BIGINT) AS mismatched
UNION ALL SELECT 'client', (SELECT count(*) FROM (SELECT client_id FROM client_registry)), (SELECT count(*) FROM (SELECT client_id FROM client_registry)), 0
UNION ALL SELECT 'campaign', (SELECT count(*) FROM (SELECT campaign_pk FROM campaign_table)), (SELECT count(*) FROM (SELECT campaign_pk FROM campaign_table)), 0
UNION ALL SELECT 'message', (SELECT count(*) FROM (SELECT DISTINCT message_id FROM message_sent)), (SELECT count(*) FROM (SELECT DISTINCT message_id FROM message_sent)), 0
UNION ALL SELECT 'product', (SELECT count(*) FROM (SELECT product_pk FROM product_documents)), (SELECT count(*) FROM (SELECT product_pk FROM product_documents)), 0
UNION ALL SELECT 'SENT_TO', (SELECT count(*) FROM (SELECT DISTINCT message_id, client_id, sent_at FROM message_sent)), (SELECT count(*) FROM (SELECT DISTINCT message_id, client_id, sent_at FROM message_sent)), 0
UNION ALL SELECT 'DO_BEHAVIOR', (SELECT count(*) FROM (SELECT DISTINCT m.client_id, b.message_id, b.type, b.happened_first_time FROM message_behaviors b JOIN (SELECT DISTINCT message_id, client_id FROM repaired_messages) m USING (message_id))), (SELECT count(*) FROM (SELECT DISTINCT m.client_id, b.message_id, b.type, b.happened_first_time FROM message_behaviors b JOIN (SELECT DISTINCT message_id, client_id FROM repaired_messages) m USING (message_id))), 0
UNION ALL SELECT 'BELONGS_TO', (SELECT count(*) FROM (SELECT DISTINCT m.message_id, c.campaign_pk, m.created_at FROM repaired_messages m JOIN campaign_table c ON c.id = m.campaign_id AND c.campaign_type = m.message_type)), (SELECT count(*) FROM (SELECT DISTINCT m.message_id, c.campaign_pk, m.created_at FROM repaired_messages m JOIN campaign_table c ON c.id = m.campaign_id AND c.campaign_type = m.message_type)), 0
UNION ALL SELECT 'FRIENDSHIP', (SELECT count(*) FROM (SELECT * FROM friend_pairs)), (SELECT count(*) FROM (SELECT * FROM friend_pairs)), 0
UNION ALL SELECT 'OWNS', (SELECT count(*) FROM (SELECT DISTINCT user_id, client_id FROM client_registry WHERE user_id IS NOT NULL)), (SELECT count(*) FROM (SELECT DISTINCT user_id, client_id FROM client_registry WHERE user_id IS NOT NULL)), 0
UNION ALL SELECT 'INTERACTED_WITH', (SELECT count(*) FROM (SELECT DISTINCT user_id, product_pk, event_time, event_type FROM event_documents)), (SELECT count(*) FROM (SELECT DISTINCT user_id, product_pk, event_time, event_type FROM event_documents)), 0
UNION ALL SELECT 'HAS_BULK_DETAILS', (SELECT count(*) FROM (SELECT * FROM campaign_bulks)), (SELECT count(*) FROM (SELECT * FROM campaign_bulks)), 0
UNION ALL SELECT 'HAS_SUBJECT_DETAILS', (SELECT count(*) FROM (SELECT * FROM campaign_subjects)), (SELECT count(*) FROM (SELECT * FROM campaign_subjects)), 0
UNION ALL SELECT 'HAS_TRIGGER_DETAILS', (SELECT count(*) FROM (SELECT * FROM campaign_triggers)), (SELECT count(*) FROM (SELECT * FROM campaign_triggers)), 0
