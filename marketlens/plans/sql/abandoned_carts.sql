WITH carts AS (SELECT user_id, product_id, max(event_time) AS carted_at FROM shop_events WHERE event_type = 'cart' GROUP BY 1, 2)
SELECT user_id, product_id, carted_at FROM carts c
WHERE NOT EXISTS (
  SELECT 1 FROM shop_events e
  WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time >= c.carted_at AND e.event_type IN ('purchase', 'remove_from_cart')
)
