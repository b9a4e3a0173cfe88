SELECT 'user' AS label, CAST(user_id AS VARCHAR) AS node_id FROM user_ids
UNION ALL SELECT 'client', CAST(client_id AS VARCHAR) FROM client_registry
UNION ALL SELECT 'campaign', CAST(campaign_pk AS VARCHAR) FROM campaign_table
UNION ALL SELECT 'message', message_id FROM (SELECT DISTINCT message_id FROM message_sent)
UNION ALL SELECT 'product', CAST(product_pk AS VARCHAR) FROM product_documents
