-- uses: product_text_index
WITH q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('electronics.audio.headset'), '[\p{L}\p{Nd}]+')) AS term)
SELECT i.product_pk, p.brand, sum(CAST(i.tf AS DOUBLE) / i.doc_len) AS score
FROM product_text_index i JOIN q USING (term) LEFT JOIN product_documents p USING (product_pk)
GROUP BY i.product_pk, p.brand
ORDER BY score DESC, product_pk
