WITH msgs AS (SELECT DISTINCT campaign_id, campaign_type, message_id FROM campaign_sends),
beh AS (
  SELECT message_id, max(CASE WHEN type = 'opened' THEN 1 ELSE 0 END) AS opened, max(CASE WHEN type = 'clicked' THEN 1 ELSE 0 END) AS clicked, max(CASE WHEN type = 'unsubscribed' THEN 1 ELSE 0 END) AS unsubscribed, max(CASE WHEN type = 'hard_bounced' THEN 1 ELSE 0 END) AS hard_bounced, max(CASE WHEN type = 'soft_bounced' THEN 1 ELSE 0 END) AS soft_bounced, max(CASE WHEN type = 'complained' THEN 1 ELSE 0 END) AS complained, max(CASE WHEN type = 'blocked' THEN 1 ELSE 0 END) AS blocked, max(CASE WHEN type = 'purchased' THEN 1 ELSE 0 END) AS purchased
  FROM message_behaviors GROUP BY message_id
)
SELECT campaign_id, campaign_type, count(*) AS sent_messages, CAST(coalesce(sum(b.opened), 0) AS BIGINT) AS opened, CAST(coalesce(sum(b.clicked), 0) AS BIGINT) AS clicked, CAST(coalesce(sum(b.unsubscribed), 0) AS BIGINT) AS unsubscribed, CAST(coalesce(sum(b.hard_bounced), 0) AS BIGINT) AS hard_bounced, CAST(coalesce(sum(b.soft_bounced), 0) AS BIGINT) AS soft_bounced, CAST(coalesce(sum(b.complained), 0) AS BIGINT) AS complained, CAST(coalesce(sum(b.blocked), 0) AS BIGINT) AS blocked, CAST(coalesce(sum(b.purchased), 0) AS BIGINT) AS purchased
FROM msgs m LEFT JOIN beh b USING (message_id)
GROUP BY campaign_id, campaign_type
