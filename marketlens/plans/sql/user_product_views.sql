SELECT product_pk, count(*) AS views FROM event_documents
WHERE user_id = 500000101 AND event_type = 'view' GROUP BY product_pk
