-- Review text (null as empty) and the 0/1 rating label.
SELECT feedback_id, coalesce(review, '') AS review,
       CAST(CASE WHEN rating >= 4 AND NOT isnan(rating) THEN 1 ELSE 0 END AS BIGINT) AS sentiment
FROM (SELECT DISTINCT feedback_id, rating, review FROM feedback)
