-- First 50 rows of filmreviews: cleaned text, model 1 label of the raw text, job id.
WITH first50 AS (SELECT row_id, text FROM review_corpus WHERE dataset = 'filmreviews' ORDER BY row_id LIMIT 50),
m AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM first50 r, m
),
sums AS (
  SELECT tok.row_id, w.class_index, sum(w.weight) AS logit
  FROM tok JOIN w USING (token) GROUP BY ALL
),
classes AS (SELECT unnest(range(len(labels))) AS class_index FROM m),
logits AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM first50 r CROSS JOIN classes c
  LEFT JOIN sums s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits GROUP BY row_id
),
labelled AS (
  SELECT r.row_id, m.labels[b.class_index + 1] AS label
  FROM first50 r CROSS JOIN m LEFT JOIN best b ON b.row_id = r.row_id
)
SELECT f.row_id, f.text, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(f.text, '(?:http|www\.)[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '<[^>\n]*>', '', 'g'), '[^a-zA-Z\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS cleaned_text, l.label AS prediction, 'trial-run' AS jobid
FROM first50 f JOIN labelled l USING (row_id)
