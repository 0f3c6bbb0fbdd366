-- The 500 most frequent review terms, indexed in term order.
WITH lab AS (SELECT DISTINCT feedback_id, coalesce(review, '') AS review FROM feedback),
toks AS (SELECT feedback_id, regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}') AS t FROM lab),
occ AS (SELECT feedback_id, unnest(t) AS term FROM toks),
terms AS (SELECT term, count(*) AS corpus_count, count(DISTINCT feedback_id) AS doc_count
          FROM occ GROUP BY term),
top AS (SELECT * FROM terms ORDER BY corpus_count DESC, term ASC LIMIT 500),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index,
                 corpus_count, doc_count FROM top)
SELECT * FROM vocab
