SELECT 'messages' AS collection, (SELECT count(*) FROM message_documents) AS row_count
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaign_table)
UNION ALL SELECT 'products', (SELECT count(*) FROM product_documents)
UNION ALL SELECT 'events', (SELECT count(*) FROM event_documents)
UNION ALL SELECT 'users', (SELECT count(*) FROM user_ids)
UNION ALL SELECT 'friends', (SELECT count(*) FROM friend_pairs)
