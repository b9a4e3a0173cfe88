SELECT 'friends' AS signal, friend2 AS friend_id, CAST(NULL AS BIGINT) AS product_pk, CAST(NULL AS BIGINT) AS score
FROM friend_pairs WHERE friend1 = 500000101
UNION ALL
SELECT 'views', CAST(NULL AS INTEGER), product_pk, count(*) FROM event_documents
WHERE user_id = 500000101 AND event_type = 'view' GROUP BY product_pk
UNION ALL
SELECT 'friend_interest', CAST(NULL AS INTEGER), e.product_pk, count(*)
FROM friend_adjacency a JOIN event_documents e ON e.user_id = a.friend_id
WHERE a.user_id = 500000101 GROUP BY e.product_pk
