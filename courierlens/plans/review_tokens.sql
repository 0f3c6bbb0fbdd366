-- Word tokens of each review with their position.
WITH lab AS (SELECT DISTINCT feedback_id, coalesce(review, '') AS review FROM feedback),
toks AS (SELECT feedback_id, regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}') AS t FROM lab)
SELECT feedback_id, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS pos, unnest(t) AS token
FROM toks
