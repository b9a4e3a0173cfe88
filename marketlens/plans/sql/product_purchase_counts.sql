SELECT product_pk, count(*) AS total FROM event_documents WHERE event_type = 'purchase' GROUP BY product_pk
