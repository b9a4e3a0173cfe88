-- uses: product_text_index
WITH q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('electronics.audio.headset'), '[\p{L}\p{Nd}]+')) AS term),
docs AS (SELECT DISTINCT product_pk, doc_len FROM product_text_index),
corpus AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(doc_len) AS avgdl FROM docs),
dfs AS (SELECT term, CAST(count(*) AS DOUBLE) AS df FROM product_text_index JOIN q USING (term) GROUP BY term)
SELECT i.product_pk, p.brand,
       sum(ln(1.0 + (c.n - d.df + 0.5) / (d.df + 0.5)) * i.tf * (1.2 + 1.0)
           / (i.tf + 1.2 * (1.0 - 0.75 + 0.75 * i.doc_len / c.avgdl))) AS score
FROM product_text_index i JOIN q USING (term) JOIN dfs d USING (term) CROSS JOIN corpus c
LEFT JOIN product_documents p USING (product_pk)
GROUP BY i.product_pk, p.brand
ORDER BY score DESC, product_pk
