WITH scored AS (
  SELECT f.friend1 AS user_id, e.product_card_pk, count(*) AS popularity_score
  FROM friend_pairs f JOIN relational_events e ON e.user_id = f.friend2 AND e.event_type = 'purchase'
  GROUP BY f.friend1, e.product_card_pk
)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.popularity_score DESC, s.product_card_pk) AS INTEGER) AS rank,
       s.product_card_pk, c.brand, s.popularity_score
FROM scored s LEFT JOIN product_cards c USING (product_card_pk)
QUALIFY rank <= 10
