-- Every class of model 1 for every non-NULL text: logit, softmax score, rank.
WITH m AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM review_corpus r, m
),
sums AS (
  SELECT tok.row_id, w.class_index, sum(w.weight) AS logit
  FROM tok JOIN w USING (token) GROUP BY ALL
),
classes AS (SELECT unnest(range(len(labels))) AS class_index FROM m),
logits AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM review_corpus r CROSS JOIN classes c
  LEFT JOIN sums s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits GROUP BY row_id
),
labelled AS (
  SELECT r.row_id, m.labels[b.class_index + 1] AS label
  FROM review_corpus r CROSS JOIN m LEFT JOIN best b ON b.row_id = r.row_id
),
top AS (SELECT row_id, max(logit) AS mx FROM logits GROUP BY row_id)
SELECT l.row_id, l.class_index::INTEGER AS class_index, m.labels[l.class_index + 1] AS label, l.logit::DOUBLE AS logit,
  exp(l.logit - t.mx) / sum(exp(l.logit - t.mx)) OVER (PARTITION BY l.row_id) AS score,
  row_number() OVER (PARTITION BY l.row_id ORDER BY l.logit DESC, l.class_index)::INTEGER AS rank
FROM logits l JOIN top t USING (row_id) CROSS JOIN m
