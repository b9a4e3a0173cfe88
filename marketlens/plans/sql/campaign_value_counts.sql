SELECT 'channel' AS column_name, 'all' AS subset, channel AS value, count(*) AS rows FROM campaigns WHERE channel IS NOT NULL GROUP BY channel
UNION ALL SELECT 'channel', 'with_topic', channel, count(*) FROM campaigns WHERE channel IS NOT NULL AND topic IS NOT NULL GROUP BY channel
UNION ALL SELECT 'campaign_type' AS column_name, 'all' AS subset, campaign_type AS value, count(*) AS rows FROM campaigns WHERE campaign_type IS NOT NULL GROUP BY campaign_type
UNION ALL SELECT 'campaign_type', 'with_topic', campaign_type, count(*) FROM campaigns WHERE campaign_type IS NOT NULL AND topic IS NOT NULL GROUP BY campaign_type
ORDER BY column_name, subset, rows DESC
