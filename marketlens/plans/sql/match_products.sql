SELECT p.product_id, c.brand, p.category_code
FROM product_cards c JOIN relational_products p USING (product_pk)
WHERE p.category_code = 'electronics.audio.headset'
