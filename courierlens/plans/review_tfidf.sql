-- TF-IDF of each review over the vocabulary, unit length per review.
WITH lab AS (SELECT DISTINCT feedback_id, coalesce(review, '') AS review FROM feedback),
toks AS (SELECT feedback_id, regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}') AS t FROM lab),
occ AS (SELECT feedback_id, unnest(t) AS term FROM toks),
terms AS (SELECT term, count(*) AS corpus_count, count(DISTINCT feedback_id) AS doc_count
          FROM occ GROUP BY term),
top AS (SELECT * FROM terms ORDER BY corpus_count DESC, term ASC LIMIT 500),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_index,
                 corpus_count, doc_count FROM top),
n AS (SELECT count(*) AS n FROM lab),
cnt AS (SELECT feedback_id, occ.term, count(*) AS c FROM occ JOIN vocab ON occ.term = vocab.term
        GROUP BY feedback_id, occ.term),
raw AS (SELECT feedback_id, cnt.term, c * (ln((1.0 + n.n) / (1.0 + vocab.doc_count)) + 1.0) AS raw
        FROM cnt JOIN vocab ON cnt.term = vocab.term, n)
SELECT feedback_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY feedback_id)) AS weight
FROM raw
