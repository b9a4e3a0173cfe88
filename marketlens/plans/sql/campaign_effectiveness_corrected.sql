WITH aud AS (
  SELECT DISTINCT campaign_id, campaign_type, client_id, CASE WHEN length(CAST(client_id AS VARCHAR)) >= 10 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS INTEGER) END AS user_id FROM campaign_sends
),
eng AS (
  SELECT DISTINCT campaign_id, campaign_type, client_id FROM attributed_interactions
  WHERE interaction_type IN ('opened', 'clicked')
),
soc AS (
  SELECT DISTINCT p.campaign_id, p.campaign_type, p.user_id
  FROM purchasing_users p
  JOIN friend_adjacency a ON a.user_id = p.user_id AND a.friend_id <> p.user_id
  JOIN purchasing_users q ON q.user_id = a.friend_id AND q.campaign_id = p.campaign_id AND q.campaign_type = p.campaign_type
),
counted AS (
  SELECT a.campaign_id, a.campaign_type,
         count(DISTINCT a.client_id) AS total_messages,
         count(DISTINCT e.client_id) AS clients_with_interaction,
         count(DISTINCT p.user_id) AS users_purchased,
         count(DISTINCT s.user_id) AS friends_who_also_purchased
  FROM aud a
  LEFT JOIN eng e ON e.campaign_id = a.campaign_id AND e.campaign_type = a.campaign_type AND e.client_id = a.client_id
  LEFT JOIN purchasing_users p ON p.campaign_id = a.campaign_id AND p.campaign_type = a.campaign_type AND p.user_id = a.user_id
  LEFT JOIN soc s ON s.campaign_id = a.campaign_id AND s.campaign_type = a.campaign_type AND s.user_id = a.user_id
  GROUP BY a.campaign_id, a.campaign_type
)
SELECT campaign_id, campaign_type, total_messages, clients_with_interaction, users_purchased, friends_who_also_purchased,
       CAST(100.0 AS DOUBLE) * users_purchased / total_messages AS conversion_rate
FROM counted
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
