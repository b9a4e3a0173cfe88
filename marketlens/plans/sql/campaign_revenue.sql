WITH sends AS (
  SELECT m.campaign_id, m.message_type AS campaign_type, m.message_id, m.sent_at, c.user_id
  FROM message_documents m
  JOIN client_registry c USING (client_id)
  JOIN campaign_keys k ON k.campaign_id = m.campaign_id AND k.campaign_type = m.message_type
),
purchases AS (SELECT row_number() OVER () AS n, user_id, event_time, price FROM event_documents WHERE event_type = 'purchase'),
credited AS (
  SELECT p.n, p.user_id, p.price, s.campaign_id, s.campaign_type,
         row_number() OVER (PARTITION BY p.n ORDER BY s.sent_at DESC, s.message_id) AS place
  FROM purchases p
  LEFT JOIN sends s ON s.user_id = p.user_id AND s.sent_at <= p.event_time AND p.event_time <= s.sent_at + INTERVAL 30 DAY
)
SELECT CAST(campaign_id AS BIGINT) AS campaign_id, campaign_type, count(DISTINCT user_id) AS buyers, count(*) AS purchases, sum(price) AS revenue
FROM credited WHERE place = 1 GROUP BY ALL
