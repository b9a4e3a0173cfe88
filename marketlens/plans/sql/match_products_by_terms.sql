WITH coded AS (
  SELECT c.product_card_pk, p.product_id, c.brand, p.category_code, regexp_extract_all(lower(p.category_code), '[\p{L}\p{Nd}]+') AS own
  FROM product_cards c JOIN relational_products p USING (product_pk) WHERE p.category_code IS NOT NULL
)
SELECT product_card_pk, product_id, brand, category_code FROM coded
WHERE list_contains(own, 'electronics') AND list_has_any(own, ['headset', 'speaker', 'camera']) AND NOT list_contains(own, 'action')
