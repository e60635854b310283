-- Model 1 labels by bucket of the text's token count.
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
n AS (SELECT row_id, len(regexp_extract_all(lower(text), '[a-z]+')) AS n FROM review_corpus WHERE text IS NOT NULL)
SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 15 THEN '1-15' WHEN n <= 63 THEN '16-63'
            WHEN n <= 255 THEN '64-255' WHEN n <= 511 THEN '256-511' ELSE '512+' END AS bucket,
  l.label, count(*)::BIGINT AS rows
FROM n JOIN labelled l USING (row_id) GROUP BY ALL
