SELECT e.product_card_pk, c.brand, count(*) AS popularity_score
FROM relational_events e
JOIN friend_pairs f ON f.friend2 = e.user_id AND f.friend1 = 500000101
LEFT JOIN product_cards c ON c.product_card_pk = e.product_card_pk
WHERE e.event_type = 'purchase'
GROUP BY e.product_card_pk, c.brand
ORDER BY popularity_score DESC, product_card_pk
LIMIT 10
