-- Rows of the latest hf submission's dataset and splits, labelled with its model;
-- no rows when the dataset is empty or lacks a requested split.
WITH sub AS (
  SELECT * FROM submissions WHERE source = 'hf' ORDER BY submitted_at DESC, submission_id DESC LIMIT 1
),
ds AS (
  SELECT r.row_id, split_part(regexp_extract(r.source_file, '[^/]*$'), '-', 1) AS split, r.text
  FROM review_corpus r, sub WHERE r.dataset = sub.dataset_name
),
valid AS (
  SELECT (SELECT count(*) FROM ds) > 0
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT unnest(splits) AS s FROM sub) q WHERE q.s NOT IN (SELECT split FROM ds)
    ) AS ok
),
chosen AS (
  SELECT ds.* FROM ds, sub, valid WHERE valid.ok AND (sub.splits IS NULL OR list_contains(sub.splits, ds.split))
),
m AS (SELECT labels, max_tokens FROM models WHERE model_id = (SELECT model_id FROM sub)),
w AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = (SELECT model_id FROM sub)),
tok AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM chosen r, m
),
sums AS (
  SELECT tok.row_id, w.class_index, sum(w.weight) AS logit
  FROM tok JOIN w USING (token) GROUP BY ALL
),
classes AS (SELECT unnest(range(len(labels))) AS class_index FROM m),
logits AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM chosen r CROSS JOIN classes c
  LEFT JOIN sums s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits GROUP BY row_id
),
labelled AS (
  SELECT r.row_id, m.labels[b.class_index + 1] AS label
  FROM chosen r CROSS JOIN m LEFT JOIN best b ON b.row_id = r.row_id
)
SELECT sub.job_id AS jobid, c.row_id, c.split, c.text, l.label
FROM chosen c JOIN labelled l USING (row_id) CROSS JOIN sub
