WITH scored AS (
  SELECT a.user_id, e.product_pk, count(*) AS friend_interest
  FROM friend_adjacency a JOIN event_documents e ON e.user_id = a.friend_id
  GROUP BY a.user_id, e.product_pk
)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.friend_interest DESC, s.product_pk) AS INTEGER) AS rank,
       s.product_pk, p.brand, s.friend_interest
FROM scored s LEFT JOIN product_documents p USING (product_pk)
QUALIFY rank <= 10
