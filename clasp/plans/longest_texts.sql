-- The 20 longest non-NULL texts in code points, ties by smaller row_id.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY length(text) DESC, row_id)::INTEGER AS rank, row_id, dataset, length(text)::BIGINT AS n_chars
  FROM review_corpus WHERE text IS NOT NULL
) WHERE rank <= 20
