WITH mine AS (SELECT * FROM event_documents WHERE user_id = 500000101 AND event_type = 'view'),
busiest AS (
  SELECT user_session FROM mine WHERE user_session IS NOT NULL
  GROUP BY user_session ORDER BY count(*) DESC, user_session LIMIT 1
)
SELECT p.product_id, arg_min(p.brand, p.product_pk) AS brand, count(*) AS views
FROM mine m SEMI JOIN busiest b ON b.user_session = m.user_session
JOIN product_documents p ON p.product_pk = m.product_pk
GROUP BY p.product_id
ORDER BY views DESC, product_id
