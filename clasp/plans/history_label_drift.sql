-- Per job: stored NEGATIVE/POSITIVE labels that model 1 would now change.
WITH h AS (SELECT id AS row_id, jobid, text, label AS stored FROM prediction_history
           WHERE text IS NOT NULL AND label IN ('NEGATIVE', 'POSITIVE')),
m AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM h r, m
),
sums AS (
  SELECT tok.row_id, w.class_index, sum(w.weight) AS logit
  FROM tok JOIN w USING (token) GROUP BY ALL
),
classes AS (SELECT unnest(range(len(labels))) AS class_index FROM m),
logits AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM h r CROSS JOIN classes c
  LEFT JOIN sums s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits GROUP BY row_id
),
labelled AS (
  SELECT r.row_id, m.labels[b.class_index + 1] AS label
  FROM h r CROSS JOIN m LEFT JOIN best b ON b.row_id = r.row_id
)
SELECT h.jobid, count(*)::BIGINT AS rows, count(*) FILTER (WHERE h.stored <> l.label)::BIGINT AS differing,
  count(*) FILTER (WHERE h.stored <> l.label) / count(*) AS share
FROM h JOIN labelled l USING (row_id) GROUP BY h.jobid
