SELECT 'raw' AS stage, 'messages' AS table_name, (SELECT count(*) FROM messages) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE messages)) AS INTEGER) AS column_count
UNION ALL SELECT 'raw' AS stage, 'campaigns' AS table_name, (SELECT count(*) FROM campaigns) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE campaigns)) AS INTEGER) AS column_count
UNION ALL SELECT 'raw' AS stage, 'shop_events' AS table_name, (SELECT count(*) FROM shop_events) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE shop_events)) AS INTEGER) AS column_count
UNION ALL SELECT 'raw' AS stage, 'first_purchases' AS table_name, (SELECT count(*) FROM first_purchases) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE first_purchases)) AS INTEGER) AS column_count
UNION ALL SELECT 'raw' AS stage, 'friends' AS table_name, (SELECT count(*) FROM friends) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE friends)) AS INTEGER) AS column_count
UNION ALL SELECT 'model', 'messages', (SELECT count(*) FROM message_templates), 6
UNION ALL SELECT 'model', 'message_sent', (SELECT count(*) FROM message_sent), 6
UNION ALL SELECT 'model', 'message_behaviors', (SELECT count(*) FROM message_behaviors), 4
UNION ALL SELECT 'model', 'campaigns', (SELECT count(*) FROM campaign_table), 5
UNION ALL SELECT 'model', 'campaign_bulks', (SELECT count(*) FROM campaign_bulks), 7
UNION ALL SELECT 'model', 'campaign_subjects', (SELECT count(*) FROM campaign_subjects), 8
UNION ALL SELECT 'model', 'campaign_triggers', (SELECT count(*) FROM campaign_triggers), 2
UNION ALL SELECT 'model', 'products', (SELECT count(*) FROM relational_products), 4
UNION ALL SELECT 'model', 'product_cards', (SELECT count(*) FROM product_cards), 3
UNION ALL SELECT 'model', 'events', (SELECT count(*) FROM relational_events), 7
UNION ALL SELECT 'model', 'clients', (SELECT count(*) FROM client_registry), 4
UNION ALL SELECT 'model', 'friends', (SELECT count(*) FROM friend_pairs), 2
UNION ALL SELECT 'model', 'users', (SELECT count(*) FROM user_ids), 1
