-- Fan-out form: the audience joined to engaged, purchasing and social sets, undone by distinct counts.
WITH aud AS (
  SELECT campaign_id, campaign_type, client_id, CASE WHEN length(CAST(client_id AS VARCHAR)) >= 10 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS INTEGER) END AS user_id FROM campaign_sends
),
counted AS (
  SELECT a.campaign_id, a.campaign_type,
         count(DISTINCT a.client_id) AS total_messages,
         count(DISTINCT CASE WHEN e.client_id IS NOT NULL THEN a.client_id END) AS clients_with_interaction,
         count(DISTINCT p.user_id) AS users_purchased,
         count(DISTINCT s.friend_user_id) AS friends_who_also_purchased
  FROM aud a
  LEFT JOIN (SELECT DISTINCT campaign_id, client_id FROM attributed_interactions
             WHERE interaction_type IN ('opened', 'clicked')) e
    ON e.campaign_id = a.campaign_id AND e.client_id = a.client_id
  LEFT JOIN (SELECT DISTINCT campaign_id, user_id FROM purchasing_users) p
    ON p.campaign_id = a.campaign_id AND p.user_id = a.user_id
  LEFT JOIN (SELECT DISTINCT campaign_id, friend_user_id FROM friend_purchases) s
    ON s.campaign_id = a.campaign_id AND s.friend_user_id = p.user_id
  GROUP BY a.campaign_id, a.campaign_type
)
SELECT campaign_id, campaign_type, total_messages, clients_with_interaction, users_purchased, friends_who_also_purchased,
       CAST(100.0 AS DOUBLE) * users_purchased / total_messages AS conversion_rate
FROM counted
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
