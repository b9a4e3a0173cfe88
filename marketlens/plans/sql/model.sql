-- The model tables as common table expressions over the five raw tables.
template_firsts AS (
  SELECT campaign_id, message_type, channel, created_at, updated_at, row_ord
  FROM messages
  QUALIFY row_number() OVER (PARTITION BY campaign_id, message_type, channel ORDER BY row_ord) = 1
),
message_templates AS (
  SELECT CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS id, campaign_id, message_type, channel, created_at, updated_at
  FROM template_firsts
),
repaired_messages AS (
  SELECT * REPLACE (regexp_replace(message_id, '^(\w{8})(\w{4})(\w{4})(\w{3})-(\w)(\w{12})$', '\1-\2-\3-\4\5-\6') AS message_id)
  FROM messages
),
message_sent AS (
  SELECT m.message_id, t.id, m.client_id, m.email_provider, m.platform, m.sent_at
  FROM repaired_messages m JOIN message_templates t USING (campaign_id, message_type, channel)
),
message_behaviors AS (
  SELECT message_id, 'opened' AS type, opened_first_time_at AS happened_first_time, opened_last_time_at AS happened_last_time FROM repaired_messages WHERE is_opened
  UNION ALL SELECT message_id, 'clicked', clicked_first_time_at, clicked_last_time_at FROM repaired_messages WHERE is_clicked
  UNION ALL SELECT message_id, 'unsubscribed', unsubscribed_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_unsubscribed
  UNION ALL SELECT message_id, 'hard_bounced', hard_bounced_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_hard_bounced
  UNION ALL SELECT message_id, 'soft_bounced', soft_bounced_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_soft_bounced
  UNION ALL SELECT message_id, 'complained', complained_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_complained
  UNION ALL SELECT message_id, 'blocked', blocked_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_blocked
  UNION ALL SELECT message_id, 'purchased', purchased_at, CAST(NULL AS TIMESTAMPTZ) FROM repaired_messages WHERE is_purchased
),
keyed_campaigns AS (
  SELECT CAST(row_number() OVER (ORDER BY row_ord) - 1 AS BIGINT) AS campaign_pk,
         * REPLACE (coalesce(ab_test, false) AS ab_test, coalesce(warmup_mode, false) AS warmup_mode, coalesce(is_test, false) AS is_test)
  FROM campaigns
),
kept_campaigns AS (
  SELECT * FROM keyed_campaigns
  WHERE NOT coalesce(is_test
                     OR (campaign_type = 'bulk' AND (started_at IS NULL OR (warmup_mode AND hour_limit IS NULL)))
                     OR (campaign_type = 'trigger' AND position IS NULL), false)
),
campaign_table AS (SELECT campaign_pk, id, campaign_type, channel, topic FROM kept_campaigns),
campaign_bulks AS (
  SELECT campaign_pk, started_at, finished_at, total_count, warmup_mode, hour_limit, ab_test
  FROM kept_campaigns WHERE campaign_type = 'bulk'
),
campaign_subjects AS (
  SELECT campaign_pk, subject_length, subject_with_personalization, subject_with_deadline, subject_with_emoji,
         subject_with_bonuses, subject_with_discount, subject_with_saleout
  FROM kept_campaigns WHERE NOT coalesce(channel IN ('sms', 'multichannel'), false)
),
campaign_triggers AS (SELECT campaign_pk, position FROM kept_campaigns WHERE campaign_type = 'trigger'),
code_counts AS (
  SELECT product_id, category_id, category_code, count(*) AS n
  FROM shop_events WHERE category_code IS NOT NULL GROUP BY product_id, category_id, category_code
),
product_codes AS (
  SELECT product_id, category_id, category_code FROM code_counts
  QUALIFY row_number() OVER (PARTITION BY product_id, category_id ORDER BY n DESC, category_code) = 1
),
relational_products AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id, p.category_id) AS BIGINT) AS product_pk,
         p.product_id, p.category_id, c.category_code
  FROM (SELECT DISTINCT product_id, category_id FROM shop_events) p
  LEFT JOIN product_codes c ON c.product_id = p.product_id AND c.category_id = p.category_id
),
variant_firsts AS (
  SELECT product_id, category_id, brand, category_code, row_ord FROM shop_events
  QUALIFY row_number() OVER (PARTITION BY product_id, category_id, brand ORDER BY row_ord) = 1
),
variants AS (
  SELECT CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS variant_pk, product_id, category_id, brand, category_code
  FROM variant_firsts
),
product_cards AS (
  SELECT v.variant_pk AS product_card_pk, p.product_pk, v.brand
  FROM variants v JOIN relational_products p ON p.product_id = v.product_id AND p.category_id = v.category_id
),
product_documents AS (
  SELECT variant_pk AS product_pk, product_id, brand, category_id, category_code FROM variants
),
event_firsts AS (
  SELECT * FROM shop_events
  QUALIFY row_number() OVER (PARTITION BY product_id, category_id, brand, user_id, event_time ORDER BY row_ord) = 1
),
kept_events AS (
  SELECT e.*, v.variant_pk
  FROM event_firsts e
  JOIN variants v ON v.product_id = e.product_id AND v.category_id = e.category_id AND v.brand IS NOT DISTINCT FROM e.brand
),
relational_events AS (
  SELECT CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS event_id, variant_pk AS product_card_pk, user_id,
         event_time, event_type, user_session, price
  FROM kept_events
),
event_documents AS (
  SELECT variant_pk AS product_pk, user_id, event_time, event_type, user_session, price FROM kept_events
),
client_sends AS (
  SELECT client_id, user_id, user_device_id FROM messages
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_ord) = 1
),
client_purchases AS (
  SELECT client_id, user_id, user_device_id, first_purchase_date FROM first_purchases
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_ord) = 1
),
client_registry AS (
  SELECT coalesce(s.client_id, f.client_id) AS client_id,
         CASE WHEN s.client_id IS NOT NULL THEN s.user_id ELSE f.user_id END AS user_id,
         CASE WHEN s.client_id IS NOT NULL THEN s.user_device_id ELSE f.user_device_id END AS user_device_id,
         f.first_purchase_date
  FROM client_sends s FULL OUTER JOIN client_purchases f ON s.client_id = f.client_id
),
friend_pairs AS (
  SELECT DISTINCT least(friend1, friend2) AS friend1, greatest(friend1, friend2) AS friend2 FROM friends
),
user_ids AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id FROM messages UNION ALL SELECT user_id FROM shop_events UNION ALL SELECT user_id FROM first_purchases
    UNION ALL SELECT friend1 FROM friends UNION ALL SELECT friend2 FROM friends
  ) WHERE user_id IS NOT NULL
),
friend_adjacency AS (
  SELECT friend1 AS user_id, friend2 AS friend_id FROM friend_pairs
  UNION SELECT friend2, friend1 FROM friend_pairs
),
message_firsts AS (
  SELECT message_id, campaign_id, message_type, client_id, channel, platform, email_provider, sent_at, created_at, updated_at
  FROM repaired_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY row_ord) = 1
),
message_documents AS (
  SELECT f.*, coalesce(b.behaviors, []) AS behaviors
  FROM message_firsts f
  LEFT JOIN (
    SELECT message_id,
           list({'type': type, 'happened_first_time': happened_first_time, 'happened_last_time': happened_last_time}
                ORDER BY happened_first_time ASC NULLS LAST, type, happened_last_time ASC NULLS LAST) AS behaviors
    FROM message_behaviors GROUP BY message_id
  ) b USING (message_id)
),
campaign_keys AS (SELECT DISTINCT CAST(id AS BIGINT) AS campaign_id, campaign_type FROM campaign_table),
campaign_sends AS (
  SELECT s.message_id, s.client_id, s.sent_at, CAST(t.campaign_id AS BIGINT) AS campaign_id, t.message_type AS campaign_type
  FROM message_sent s JOIN message_templates t ON t.id = s.id
  SEMI JOIN campaign_keys k ON k.campaign_id = t.campaign_id AND k.campaign_type = t.message_type
),
attributed_interactions AS (
  SELECT DISTINCT s.client_id, CAST(c.id AS BIGINT) AS campaign_id, c.campaign_type,
         b.happened_first_time AS interaction_time, b.type AS interaction_type
  FROM message_sent s
  JOIN message_templates t ON t.id = s.id
  JOIN campaign_table c ON c.id = t.campaign_id AND c.campaign_type = t.message_type
  LEFT JOIN campaign_bulks k ON k.campaign_pk = c.campaign_pk
  JOIN message_behaviors b ON b.message_id = s.message_id
  WHERE b.happened_first_time IS NOT NULL
    AND b.happened_first_time BETWEEN s.sent_at AND s.sent_at + INTERVAL 30 DAY
    AND (c.campaign_type <> 'bulk'
         OR b.happened_first_time BETWEEN k.started_at AND coalesce(k.finished_at, TIMESTAMPTZ '2024-06-01 00:00:00+00'))
),
purchasing_users AS (
  SELECT DISTINCT CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS INTEGER) AS user_id, campaign_id, campaign_type
  FROM attributed_interactions
  WHERE interaction_type = 'purchased' AND length(CAST(client_id AS VARCHAR)) >= 10
),
friend_purchases AS (
  SELECT DISTINCT f.friend2 AS friend_user_id, p.campaign_id, p.campaign_type
  FROM purchasing_users p
  JOIN friend_pairs f ON f.friend1 = p.user_id
  WHERE EXISTS (SELECT 1 FROM purchasing_users q WHERE q.user_id = f.friend2 AND q.campaign_id = p.campaign_id)
)
