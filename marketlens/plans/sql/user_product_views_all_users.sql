SELECT user_id, product_pk, count(*) AS views FROM event_documents
WHERE event_type = 'view' GROUP BY user_id, product_pk
