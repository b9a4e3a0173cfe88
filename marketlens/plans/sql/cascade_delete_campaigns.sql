WITH doomed AS (SELECT * FROM campaign_table WHERE channel = 'sms'),
remaining AS (SELECT * FROM campaign_table c WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.campaign_pk = c.campaign_pk)),
dropped_templates AS (
  SELECT id FROM message_templates t
  WHERE EXISTS (SELECT 1 FROM doomed d WHERE d.id = t.campaign_id AND d.campaign_type = t.message_type)
    AND NOT EXISTS (SELECT 1 FROM remaining r WHERE r.id = t.campaign_id AND r.campaign_type = t.message_type)
),
sent_after AS (SELECT * FROM message_sent s WHERE NOT EXISTS (SELECT 1 FROM dropped_templates d WHERE d.id = s.id)),
lost AS (SELECT DISTINCT message_id FROM message_sent EXCEPT SELECT DISTINCT message_id FROM sent_after)
SELECT 'campaigns' AS table_name, (SELECT count(*) FROM campaign_table) AS rows_before, (SELECT count(*) FROM remaining) AS rows_after
UNION ALL SELECT 'campaign_bulks', (SELECT count(*) FROM campaign_bulks),
  (SELECT count(*) FROM campaign_bulks b WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.campaign_pk = b.campaign_pk))
UNION ALL SELECT 'campaign_subjects', (SELECT count(*) FROM campaign_subjects),
  (SELECT count(*) FROM campaign_subjects b WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.campaign_pk = b.campaign_pk))
UNION ALL SELECT 'campaign_triggers', (SELECT count(*) FROM campaign_triggers),
  (SELECT count(*) FROM campaign_triggers b WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.campaign_pk = b.campaign_pk))
UNION ALL SELECT 'messages', (SELECT count(*) FROM message_templates),
  (SELECT count(*) FROM message_templates t WHERE NOT EXISTS (SELECT 1 FROM dropped_templates d WHERE d.id = t.id))
UNION ALL SELECT 'message_sent', (SELECT count(*) FROM message_sent), (SELECT count(*) FROM sent_after)
UNION ALL SELECT 'message_behaviors', (SELECT count(*) FROM message_behaviors),
  (SELECT count(*) FROM message_behaviors b WHERE NOT EXISTS (SELECT 1 FROM lost l WHERE l.message_id = b.message_id))
