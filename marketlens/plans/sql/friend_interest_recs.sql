SELECT e.product_pk, p.brand, count(*) AS friend_interest
FROM friend_adjacency a
JOIN event_documents e ON e.user_id = a.friend_id
LEFT JOIN product_documents p ON p.product_pk = e.product_pk
WHERE a.user_id = 500000101
GROUP BY e.product_pk, p.brand
ORDER BY friend_interest DESC, product_pk
LIMIT 10
