SELECT 'products' AS table_name, 'product_pk' AS rule, (SELECT count(*) FROM relational_products WHERE product_pk IS NULL) AS violations
UNION ALL SELECT 'products', 'product_id', (SELECT count(*) FROM relational_products WHERE product_id IS NULL)
UNION ALL SELECT 'products', 'category_id', (SELECT count(*) FROM relational_products WHERE category_id IS NULL)
UNION ALL SELECT 'product_cards', 'product_card_pk', (SELECT count(*) FROM product_cards WHERE product_card_pk IS NULL)
UNION ALL SELECT 'product_cards', 'product_pk', (SELECT count(*) FROM product_cards WHERE product_pk IS NULL)
UNION ALL SELECT 'users', 'user_id', (SELECT count(*) FROM user_ids WHERE user_id IS NULL)
UNION ALL SELECT 'events', 'event_id', (SELECT count(*) FROM relational_events WHERE event_id IS NULL)
UNION ALL SELECT 'events', 'product_card_pk', (SELECT count(*) FROM relational_events WHERE product_card_pk IS NULL)
UNION ALL SELECT 'events', 'user_id', (SELECT count(*) FROM relational_events WHERE user_id IS NULL)
UNION ALL SELECT 'events', 'event_time', (SELECT count(*) FROM relational_events WHERE event_time IS NULL)
UNION ALL SELECT 'events', 'event_type', (SELECT count(*) FROM relational_events WHERE event_type IS NULL)
UNION ALL SELECT 'events', 'user_session', (SELECT count(*) FROM relational_events WHERE user_session IS NULL)
UNION ALL SELECT 'events', 'price', (SELECT count(*) FROM relational_events WHERE price IS NULL)
UNION ALL SELECT 'campaigns', 'campaign_pk', (SELECT count(*) FROM campaign_table WHERE campaign_pk IS NULL)
UNION ALL SELECT 'campaigns', 'id', (SELECT count(*) FROM campaign_table WHERE id IS NULL)
UNION ALL SELECT 'campaigns', 'campaign_type', (SELECT count(*) FROM campaign_table WHERE campaign_type IS NULL)
UNION ALL SELECT 'campaigns', 'channel', (SELECT count(*) FROM campaign_table WHERE channel IS NULL)
UNION ALL SELECT 'messages', 'id', (SELECT count(*) FROM message_templates WHERE id IS NULL)
UNION ALL SELECT 'messages', 'campaign_id', (SELECT count(*) FROM message_templates WHERE campaign_id IS NULL)
UNION ALL SELECT 'messages', 'message_type', (SELECT count(*) FROM message_templates WHERE message_type IS NULL)
UNION ALL SELECT 'messages', 'channel', (SELECT count(*) FROM message_templates WHERE channel IS NULL)
UNION ALL SELECT 'messages', 'created_at', (SELECT count(*) FROM message_templates WHERE created_at IS NULL)
UNION ALL SELECT 'messages', 'updated_at', (SELECT count(*) FROM message_templates WHERE updated_at IS NULL)
UNION ALL SELECT 'clients', 'client_id', (SELECT count(*) FROM client_registry WHERE client_id IS NULL)
UNION ALL SELECT 'friends', 'friend1', (SELECT count(*) FROM friend_pairs WHERE friend1 IS NULL)
UNION ALL SELECT 'friends', 'friend2', (SELECT count(*) FROM friend_pairs WHERE friend2 IS NULL)
UNION ALL SELECT 'campaign_bulks', 'campaign_pk', (SELECT count(*) FROM campaign_bulks WHERE campaign_pk IS NULL)
UNION ALL SELECT 'campaign_bulks', 'started_at', (SELECT count(*) FROM campaign_bulks WHERE started_at IS NULL)
UNION ALL SELECT 'campaign_bulks', 'total_count', (SELECT count(*) FROM campaign_bulks WHERE total_count IS NULL)
UNION ALL SELECT 'campaign_bulks', 'warmup_mode', (SELECT count(*) FROM campaign_bulks WHERE warmup_mode IS NULL)
UNION ALL SELECT 'campaign_bulks', 'ab_test', (SELECT count(*) FROM campaign_bulks WHERE ab_test IS NULL)
UNION ALL SELECT 'campaign_subjects', 'campaign_pk', (SELECT count(*) FROM campaign_subjects WHERE campaign_pk IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_length', (SELECT count(*) FROM campaign_subjects WHERE subject_length IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_personalization', (SELECT count(*) FROM campaign_subjects WHERE subject_with_personalization IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_deadline', (SELECT count(*) FROM campaign_subjects WHERE subject_with_deadline IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_emoji', (SELECT count(*) FROM campaign_subjects WHERE subject_with_emoji IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_bonuses', (SELECT count(*) FROM campaign_subjects WHERE subject_with_bonuses IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_discount', (SELECT count(*) FROM campaign_subjects WHERE subject_with_discount IS NULL)
UNION ALL SELECT 'campaign_subjects', 'subject_with_saleout', (SELECT count(*) FROM campaign_subjects WHERE subject_with_saleout IS NULL)
UNION ALL SELECT 'campaign_triggers', 'campaign_pk', (SELECT count(*) FROM campaign_triggers WHERE campaign_pk IS NULL)
UNION ALL SELECT 'campaign_triggers', 'position', (SELECT count(*) FROM campaign_triggers WHERE position IS NULL)
UNION ALL SELECT 'message_sent', 'message_id', (SELECT count(*) FROM message_sent WHERE message_id IS NULL)
UNION ALL SELECT 'message_sent', 'id', (SELECT count(*) FROM message_sent WHERE id IS NULL)
UNION ALL SELECT 'message_sent', 'client_id', (SELECT count(*) FROM message_sent WHERE client_id IS NULL)
UNION ALL SELECT 'message_sent', 'sent_at', (SELECT count(*) FROM message_sent WHERE sent_at IS NULL)
UNION ALL SELECT 'message_behaviors', 'message_id', (SELECT count(*) FROM message_behaviors WHERE message_id IS NULL)
UNION ALL SELECT 'message_behaviors', 'type', (SELECT count(*) FROM message_behaviors WHERE type IS NULL)
UNION ALL SELECT 'message_behaviors', 'happened_first_time', (SELECT count(*) FROM message_behaviors WHERE happened_first_time IS NULL)
