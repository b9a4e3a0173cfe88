SELECT * FROM product_cards
