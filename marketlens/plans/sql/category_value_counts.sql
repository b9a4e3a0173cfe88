SELECT 'messages' AS table_name, 'message_type' AS column_name, message_type AS value, count(*) AS "rows" FROM messages GROUP BY ALL
UNION ALL SELECT 'messages', 'channel', channel, count(*) FROM messages GROUP BY ALL
UNION ALL SELECT 'messages', 'platform', platform, count(*) FROM messages GROUP BY ALL
UNION ALL SELECT 'messages', 'stream', stream, count(*) FROM messages GROUP BY ALL
UNION ALL SELECT 'campaigns', 'campaign_type', campaign_type, count(*) FROM campaigns GROUP BY ALL
UNION ALL SELECT 'campaigns', 'channel', channel, count(*) FROM campaigns GROUP BY ALL
UNION ALL SELECT 'shop_events', 'event_type', event_type, count(*) FROM shop_events GROUP BY ALL
UNION ALL SELECT 'shop_events', 'category_code', category_code, count(*) FROM shop_events GROUP BY ALL
UNION ALL SELECT 'shop_events', 'brand', brand, count(*) FROM shop_events GROUP BY ALL
