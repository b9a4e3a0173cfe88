SELECT * FROM product_documents
