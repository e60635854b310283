-- Cross-tabulation of model 1 and model 2 labels over non-NULL texts.
WITH m_a AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w_a AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok_a AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m_a.max_tokens)) AS token
  FROM review_corpus r, m_a
),
sums_a AS (
  SELECT tok_a.row_id, w_a.class_index, sum(w_a.weight) AS logit
  FROM tok_a JOIN w_a USING (token) GROUP BY ALL
),
classes_a AS (SELECT unnest(range(len(labels))) AS class_index FROM m_a),
logits_a AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM review_corpus r CROSS JOIN classes_a c
  LEFT JOIN sums_a s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best_a AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits_a GROUP BY row_id
),
labelled_a AS (
  SELECT r.row_id, m_a.labels[b.class_index + 1] AS label
  FROM review_corpus r CROSS JOIN m_a LEFT JOIN best_a b ON b.row_id = r.row_id
),
m_b AS (SELECT labels, max_tokens FROM models WHERE model_id = 2),
w_b AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 2),
tok_b AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m_b.max_tokens)) AS token
  FROM review_corpus r, m_b
),
sums_b AS (
  SELECT tok_b.row_id, w_b.class_index, sum(w_b.weight) AS logit
  FROM tok_b JOIN w_b USING (token) GROUP BY ALL
),
classes_b AS (SELECT unnest(range(len(labels))) AS class_index FROM m_b),
logits_b AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM review_corpus r CROSS JOIN classes_b c
  LEFT JOIN sums_b s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best_b AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits_b GROUP BY row_id
),
labelled_b AS (
  SELECT r.row_id, m_b.labels[b.class_index + 1] AS label
  FROM review_corpus r CROSS JOIN m_b LEFT JOIN best_b b ON b.row_id = r.row_id
)
SELECT a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS rows
FROM review_corpus r JOIN labelled_a a USING (row_id) JOIN labelled_b b USING (row_id)
WHERE r.text IS NOT NULL
GROUP BY ALL
