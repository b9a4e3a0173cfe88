SELECT 'user' AS name, 'node' AS kind, (SELECT count(*) FROM (SELECT user_id FROM user_ids)) AS row_count
UNION ALL SELECT 'client', 'node', (SELECT count(*) FROM (SELECT client_id FROM client_registry))
UNION ALL SELECT 'campaign', 'node', (SELECT count(*) FROM (SELECT campaign_pk FROM campaign_table))
UNION ALL SELECT 'message', 'node', (SELECT count(*) FROM (SELECT DISTINCT message_id FROM message_sent))
UNION ALL SELECT 'product', 'node', (SELECT count(*) FROM (SELECT product_pk FROM product_documents))
UNION ALL SELECT 'SENT_TO', 'edge', (SELECT count(*) FROM (SELECT DISTINCT message_id, client_id, sent_at FROM message_sent))
UNION ALL SELECT 'DO_BEHAVIOR', 'edge', (SELECT count(*) FROM (SELECT DISTINCT m.client_id, b.message_id, b.type, b.happened_first_time FROM message_behaviors b JOIN (SELECT DISTINCT message_id, client_id FROM repaired_messages) m USING (message_id)))
UNION ALL SELECT 'BELONGS_TO', 'edge', (SELECT count(*) FROM (SELECT DISTINCT m.message_id, c.campaign_pk, m.created_at FROM repaired_messages m JOIN campaign_table c ON c.id = m.campaign_id AND c.campaign_type = m.message_type))
UNION ALL SELECT 'FRIENDSHIP', 'edge', (SELECT count(*) FROM (SELECT * FROM friend_pairs))
UNION ALL SELECT 'OWNS', 'edge', (SELECT count(*) FROM (SELECT DISTINCT user_id, client_id FROM client_registry WHERE user_id IS NOT NULL))
UNION ALL SELECT 'INTERACTED_WITH', 'edge', (SELECT count(*) FROM (SELECT DISTINCT user_id, product_pk, event_time, event_type FROM event_documents))
UNION ALL SELECT 'HAS_BULK_DETAILS', 'edge', (SELECT count(*) FROM (SELECT * FROM campaign_bulks))
UNION ALL SELECT 'HAS_SUBJECT_DETAILS', 'edge', (SELECT count(*) FROM (SELECT * FROM campaign_subjects))
UNION ALL SELECT 'HAS_TRIGGER_DETAILS', 'edge', (SELECT count(*) FROM (SELECT * FROM campaign_triggers))
