WITH belongs AS (
  SELECT DISTINCT m.message_id, CAST(m.campaign_id AS BIGINT) AS campaign_id
  FROM repaired_messages m
  SEMI JOIN campaign_table c ON c.id = m.campaign_id AND c.campaign_type = m.message_type
),
recipients AS (
  SELECT b.campaign_id, r.user_id, min(s.sent_at) AS t0
  FROM message_sent s JOIN belongs b USING (message_id) JOIN client_registry r ON r.client_id = s.client_id
  WHERE r.user_id IS NOT NULL GROUP BY ALL
)
SELECT r.user_id, count(DISTINCT e.product_pk) AS purchased_products
FROM recipients r JOIN event_documents e ON e.user_id = r.user_id AND e.event_type = 'purchase' AND e.event_time > r.t0
WHERE r.campaign_id = 1
GROUP BY r.user_id
ORDER BY purchased_products DESC
