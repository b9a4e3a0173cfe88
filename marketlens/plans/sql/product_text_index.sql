WITH toks AS (
  SELECT product_pk, regexp_extract_all(lower(category_code), '[\p{L}\p{Nd}]+') AS terms FROM product_documents WHERE category_code IS NOT NULL
),
postings AS (SELECT product_pk, len(terms) AS doc_len, unnest(terms) AS term FROM toks WHERE len(terms) > 0)
SELECT product_pk, term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(doc_len) AS INTEGER) AS doc_len
FROM postings GROUP BY product_pk, term
