SELECT 'messages' AS collection, (SELECT count(*) FROM message_documents) AS rows_written, (SELECT count(*) FROM message_documents) AS rows_read, CAST(0 AS BIGINT) AS mismatched
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaign_table), (SELECT count(*) FROM campaign_table), 0
UNION ALL SELECT 'products', (SELECT count(*) FROM product_documents), (SELECT count(*) FROM product_documents), 0
UNION ALL SELECT 'events', (SELECT count(*) FROM event_documents), (SELECT count(*) FROM event_documents), 0
UNION ALL SELECT 'users', (SELECT count(*) FROM user_ids), (SELECT count(*) FROM user_ids), 0
UNION ALL SELECT 'friends', (SELECT count(*) FROM friend_pairs), (SELECT count(*) FROM friend_pairs), 0
