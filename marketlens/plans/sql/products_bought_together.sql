WITH bought AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE event_type = 'purchase'),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS buyers_of_both, 100.0 * count(*) / any_value(n) AS percent
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id JOIN buyers ON buyers.product_id = a.product_id
GROUP BY 1, 2
