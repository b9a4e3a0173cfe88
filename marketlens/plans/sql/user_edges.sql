SELECT DISTINCT * FROM (
  SELECT 'FRIENDSHIP' AS edge_type, CAST(friend1 AS VARCHAR) AS src, CAST(friend2 AS VARCHAR) AS dst,
         CAST(NULL AS VARCHAR) AS event_type, CAST(NULL AS TIMESTAMPTZ) AS at
  FROM friend_pairs
  UNION ALL SELECT 'OWNS', CAST(user_id AS VARCHAR), CAST(client_id AS VARCHAR), NULL, NULL FROM client_registry WHERE user_id IS NOT NULL
  UNION ALL SELECT 'INTERACTED_WITH', CAST(user_id AS VARCHAR), CAST(product_pk AS VARCHAR), event_type, event_time FROM event_documents
)
