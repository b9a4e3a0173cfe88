SELECT 'product_cards' AS table_name, 'product_cards(product_pk)>products' AS rule, (SELECT count(*) FROM product_cards c WHERE c.product_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM relational_products p WHERE p.product_pk = c.product_pk)) AS violations
UNION ALL SELECT 'events', 'events(product_card_pk)>product_cards', (SELECT count(*) FROM relational_events c WHERE c.product_card_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_cards p WHERE p.product_card_pk = c.product_card_pk))
UNION ALL SELECT 'events', 'events(user_id)>users', (SELECT count(*) FROM relational_events c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_ids p WHERE p.user_id = c.user_id))
UNION ALL SELECT 'messages', 'messages(campaign_id,message_type)>campaigns', (SELECT count(*) FROM message_templates c WHERE c.campaign_id IS NOT NULL AND c.message_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_table p WHERE p.id = c.campaign_id AND p.campaign_type = c.message_type))
UNION ALL SELECT 'friends', 'friends(friend1)>users', (SELECT count(*) FROM friend_pairs c WHERE c.friend1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_ids p WHERE p.user_id = c.friend1))
UNION ALL SELECT 'friends', 'friends(friend2)>users', (SELECT count(*) FROM friend_pairs c WHERE c.friend2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_ids p WHERE p.user_id = c.friend2))
UNION ALL SELECT 'campaign_bulks', 'campaign_bulks(campaign_pk)>campaigns', (SELECT count(*) FROM campaign_bulks c WHERE c.campaign_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_table p WHERE p.campaign_pk = c.campaign_pk))
UNION ALL SELECT 'campaign_subjects', 'campaign_subjects(campaign_pk)>campaigns', (SELECT count(*) FROM campaign_subjects c WHERE c.campaign_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_table p WHERE p.campaign_pk = c.campaign_pk))
UNION ALL SELECT 'campaign_triggers', 'campaign_triggers(campaign_pk)>campaigns', (SELECT count(*) FROM campaign_triggers c WHERE c.campaign_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_table p WHERE p.campaign_pk = c.campaign_pk))
UNION ALL SELECT 'message_sent', 'message_sent(client_id)>clients', (SELECT count(*) FROM message_sent c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_registry p WHERE p.client_id = c.client_id))
UNION ALL SELECT 'message_sent', 'message_sent(id)>messages', (SELECT count(*) FROM message_sent c WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM message_templates p WHERE p.id = c.id))
UNION ALL SELECT 'message_behaviors', 'message_behaviors(message_id)>message_sent', (SELECT count(*) FROM message_behaviors c WHERE c.message_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM message_sent p WHERE p.message_id = c.message_id))
