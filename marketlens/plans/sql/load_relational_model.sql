SELECT 'messages' AS table_name, (SELECT count(*) FROM message_templates) AS row_count
UNION ALL SELECT 'message_sent', (SELECT count(*) FROM message_sent)
UNION ALL SELECT 'message_behaviors', (SELECT count(*) FROM message_behaviors)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaign_table)
UNION ALL SELECT 'campaign_bulks', (SELECT count(*) FROM campaign_bulks)
UNION ALL SELECT 'campaign_subjects', (SELECT count(*) FROM campaign_subjects)
UNION ALL SELECT 'campaign_triggers', (SELECT count(*) FROM campaign_triggers)
UNION ALL SELECT 'products', (SELECT count(*) FROM relational_products)
UNION ALL SELECT 'product_cards', (SELECT count(*) FROM product_cards)
UNION ALL SELECT 'events', (SELECT count(*) FROM relational_events)
UNION ALL SELECT 'clients', (SELECT count(*) FROM client_registry)
UNION ALL SELECT 'friends', (SELECT count(*) FROM friend_pairs)
UNION ALL SELECT 'users', (SELECT count(*) FROM user_ids)
