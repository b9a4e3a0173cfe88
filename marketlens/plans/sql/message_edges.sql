SELECT DISTINCT * FROM (
  SELECT 'SENT_TO' AS edge_type, message_id AS src, CAST(client_id AS VARCHAR) AS dst, CAST(NULL AS VARCHAR) AS behaviour,
         sent_at AS at
  FROM message_sent
  UNION ALL
  SELECT 'DO_BEHAVIOR', CAST(m.client_id AS VARCHAR), b.message_id, b.type, b.happened_first_time
  FROM message_behaviors b JOIN (SELECT DISTINCT message_id, client_id FROM repaired_messages) m USING (message_id)
  UNION ALL
  SELECT 'BELONGS_TO', m.message_id, CAST(c.campaign_pk AS VARCHAR), NULL, m.created_at
  FROM repaired_messages m JOIN campaign_table c ON c.id = m.campaign_id AND c.campaign_type = m.message_type
)
