-- Documents per (recorded language, model 4 guess) and the share of the language's documents.
WITH m AS (SELECT labels, max_tokens FROM models WHERE model_id = 4),
w AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 4),
tok AS (
  SELECT r.doc_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM documents r, m
),
sums AS (
  SELECT tok.doc_id, w.class_index, sum(w.weight) AS logit
  FROM tok JOIN w USING (token) GROUP BY ALL
),
classes AS (SELECT unnest(range(len(labels))) AS class_index FROM m),
logits AS (
  SELECT r.doc_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM documents r CROSS JOIN classes c
  LEFT JOIN sums s ON s.doc_id = r.doc_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best AS (
  SELECT doc_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits GROUP BY doc_id
),
labelled AS (
  SELECT r.doc_id, m.labels[b.class_index + 1] AS label
  FROM documents r CROSS JOIN m LEFT JOIN best b ON b.doc_id = r.doc_id
),
g AS (SELECT d.lang, l.label AS guess, count(*) AS n FROM documents d JOIN labelled l USING (doc_id) GROUP BY ALL)
SELECT lang, guess, n::BIGINT AS rows, n / sum(n) OVER (PARTITION BY lang) AS share FROM g
