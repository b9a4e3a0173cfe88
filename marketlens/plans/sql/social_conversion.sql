WITH camp AS (SELECT DISTINCT CAST(id AS BIGINT) AS campaign_id, campaign_type FROM campaign_table),
buyers AS (
  SELECT CAST(d.campaign_id AS BIGINT) AS campaign_id, d.message_type AS campaign_type, d.message_id, d.client_id,
         CASE WHEN length(CAST(d.client_id AS VARCHAR)) >= 10 THEN CAST(substr(CAST(d.client_id AS VARCHAR), 10, 9) AS INTEGER) END AS user_id,
         (list_contains(list_transform(d.behaviors, lambda x: x.type), 'opened')
          OR list_contains(list_transform(d.behaviors, lambda x: x.type), 'clicked')) AS engaged
  FROM message_documents d
  SEMI JOIN camp c ON c.campaign_id = d.campaign_id AND c.campaign_type = d.message_type
  WHERE list_contains(list_transform(d.behaviors, lambda x: x.type), 'purchased')
),
bu AS (SELECT DISTINCT campaign_id, campaign_type, user_id FROM buyers WHERE user_id IS NOT NULL),
sf AS (
  SELECT DISTINCT b.campaign_id, b.campaign_type, b.user_id, a.friend_id
  FROM bu b
  JOIN friend_adjacency a ON a.user_id = b.user_id
  JOIN bu f ON f.campaign_id = b.campaign_id AND f.campaign_type = b.campaign_type AND f.user_id = a.friend_id
),
surv AS (
  SELECT b.* FROM buyers b
  SEMI JOIN sf ON sf.campaign_id = b.campaign_id AND sf.campaign_type = b.campaign_type AND sf.user_id = b.user_id
),
firsts AS (SELECT campaign_id, campaign_type, arg_min(user_id, message_id) AS first_user FROM surv GROUP BY ALL),
agg AS (
  SELECT campaign_id, campaign_type,
         count(DISTINCT client_id) AS total_messages,
         count(DISTINCT CASE WHEN engaged THEN client_id END) + max(CASE WHEN engaged THEN 0 ELSE 1 END) AS clients_with_interaction,
         count(DISTINCT user_id) AS users_purchased
  FROM surv GROUP BY ALL
)
SELECT a.campaign_id, a.campaign_type, a.total_messages, CAST(a.clients_with_interaction AS BIGINT) AS clients_with_interaction,
       a.users_purchased,
       (SELECT count(DISTINCT friend_id) FROM sf
        WHERE sf.campaign_id = a.campaign_id AND sf.campaign_type = a.campaign_type AND sf.user_id = f.first_user)
         AS friends_who_also_purchased,
       CAST(100.0 AS DOUBLE) * a.users_purchased / a.total_messages AS conversion_rate
FROM agg a JOIN firsts f USING (campaign_id, campaign_type)
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
