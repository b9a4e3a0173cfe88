-- uses: match_products, search_any, search_bm25
SELECT 'match' AS method, product_id, CAST(NULL AS BIGINT) AS product_pk, brand, CAST(NULL AS DOUBLE) AS score FROM match_products
UNION ALL SELECT 'any', CAST(NULL AS INTEGER), product_pk, brand, score FROM search_any
UNION ALL SELECT 'bm25', CAST(NULL AS INTEGER), product_pk, brand, score FROM search_bm25
