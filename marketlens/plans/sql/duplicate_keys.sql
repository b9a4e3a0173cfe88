SELECT 'products' AS table_name, 'product_pk' AS rule, (SELECT count(*) - count(DISTINCT product_pk) FROM relational_products WHERE product_pk IS NOT NULL) AS violations
UNION ALL SELECT 'products', 'product_id,category_id', (SELECT count(*) - count(DISTINCT (product_id, category_id,)) FROM relational_products WHERE product_id IS NOT NULL AND category_id IS NOT NULL)
UNION ALL SELECT 'product_cards', 'product_card_pk', (SELECT count(*) - count(DISTINCT product_card_pk) FROM product_cards WHERE product_card_pk IS NOT NULL)
UNION ALL SELECT 'product_cards', 'brand,product_pk', (SELECT count(*) - count(DISTINCT (brand, product_pk,)) FROM product_cards WHERE brand IS NOT NULL AND product_pk IS NOT NULL)
UNION ALL SELECT 'users', 'user_id', (SELECT count(*) - count(DISTINCT user_id) FROM user_ids WHERE user_id IS NOT NULL)
UNION ALL SELECT 'events', 'event_id', (SELECT count(*) - count(DISTINCT event_id) FROM relational_events WHERE event_id IS NOT NULL)
UNION ALL SELECT 'events', 'user_id,event_time,product_card_pk', (SELECT count(*) - count(DISTINCT (user_id, event_time, product_card_pk,)) FROM relational_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND product_card_pk IS NOT NULL)
UNION ALL SELECT 'campaigns', 'campaign_pk', (SELECT count(*) - count(DISTINCT campaign_pk) FROM campaign_table WHERE campaign_pk IS NOT NULL)
UNION ALL SELECT 'campaigns', 'id,campaign_type', (SELECT count(*) - count(DISTINCT (id, campaign_type,)) FROM campaign_table WHERE id IS NOT NULL AND campaign_type IS NOT NULL)
UNION ALL SELECT 'messages', 'id', (SELECT count(*) - count(DISTINCT id) FROM message_templates WHERE id IS NOT NULL)
UNION ALL SELECT 'messages', 'campaign_id,message_type,channel', (SELECT count(*) - count(DISTINCT (campaign_id, message_type, channel,)) FROM message_templates WHERE campaign_id IS NOT NULL AND message_type IS NOT NULL AND channel IS NOT NULL)
UNION ALL SELECT 'clients', 'client_id', (SELECT count(*) - count(DISTINCT client_id) FROM client_registry WHERE client_id IS NOT NULL)
UNION ALL SELECT 'friends', 'friend1,friend2', (SELECT count(*) - count(DISTINCT (friend1, friend2,)) FROM friend_pairs WHERE friend1 IS NOT NULL AND friend2 IS NOT NULL)
UNION ALL SELECT 'campaign_bulks', 'campaign_pk', (SELECT count(*) - count(DISTINCT campaign_pk) FROM campaign_bulks WHERE campaign_pk IS NOT NULL)
UNION ALL SELECT 'campaign_subjects', 'campaign_pk', (SELECT count(*) - count(DISTINCT campaign_pk) FROM campaign_subjects WHERE campaign_pk IS NOT NULL)
UNION ALL SELECT 'campaign_triggers', 'campaign_pk', (SELECT count(*) - count(DISTINCT campaign_pk) FROM campaign_triggers WHERE campaign_pk IS NOT NULL)
UNION ALL SELECT 'message_sent', 'message_id', (SELECT count(*) - count(DISTINCT message_id) FROM message_sent WHERE message_id IS NOT NULL)
UNION ALL SELECT 'message_behaviors', 'message_id,type', (SELECT count(*) - count(DISTINCT (message_id, type,)) FROM message_behaviors WHERE message_id IS NOT NULL AND type IS NOT NULL)
