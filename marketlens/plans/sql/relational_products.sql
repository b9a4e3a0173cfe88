SELECT * FROM relational_products
