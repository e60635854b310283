-- Per dataset: non-NULL texts whose model 1 label changes when the text is cleaned.
WITH cleaned AS (SELECT row_id, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?:http|www\.)[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '<[^>\n]*>', '', 'g'), '[^a-zA-Z\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS text FROM review_corpus WHERE text IS NOT NULL),
m_raw AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w_raw AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok_raw AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m_raw.max_tokens)) AS token
  FROM review_corpus r, m_raw
),
sums_raw AS (
  SELECT tok_raw.row_id, w_raw.class_index, sum(w_raw.weight) AS logit
  FROM tok_raw JOIN w_raw USING (token) GROUP BY ALL
),
classes_raw AS (SELECT unnest(range(len(labels))) AS class_index FROM m_raw),
logits_raw AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM review_corpus r CROSS JOIN classes_raw c
  LEFT JOIN sums_raw s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best_raw AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits_raw GROUP BY row_id
),
labelled_raw AS (
  SELECT r.row_id, m_raw.labels[b.class_index + 1] AS label
  FROM review_corpus r CROSS JOIN m_raw LEFT JOIN best_raw b ON b.row_id = r.row_id
),
m_c AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w_c AS (SELECT token, class_index, weight FROM token_weights WHERE model_id = 1),
tok_c AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m_c.max_tokens)) AS token
  FROM cleaned r, m_c
),
sums_c AS (
  SELECT tok_c.row_id, w_c.class_index, sum(w_c.weight) AS logit
  FROM tok_c JOIN w_c USING (token) GROUP BY ALL
),
classes_c AS (SELECT unnest(range(len(labels))) AS class_index FROM m_c),
logits_c AS (
  SELECT r.row_id, c.class_index, coalesce(s.logit, 0) AS logit
  FROM cleaned r CROSS JOIN classes_c c
  LEFT JOIN sums_c s ON s.row_id = r.row_id AND s.class_index = c.class_index
  WHERE r.text IS NOT NULL
),
best_c AS (
  SELECT row_id, first(class_index ORDER BY logit DESC, class_index) AS class_index
  FROM logits_c GROUP BY row_id
),
labelled_c AS (
  SELECT r.row_id, m_c.labels[b.class_index + 1] AS label
  FROM cleaned r CROSS JOIN m_c LEFT JOIN best_c b ON b.row_id = r.row_id
)
SELECT r.dataset, count(*)::BIGINT AS texts,
  count(*) FILTER (WHERE a.label IS DISTINCT FROM b.label)::BIGINT AS changed,
  count(*) FILTER (WHERE a.label IS DISTINCT FROM b.label) / count(*) AS share_changed
FROM review_corpus r JOIN labelled_raw a USING (row_id) JOIN labelled_c b USING (row_id)
WHERE r.text IS NOT NULL
GROUP BY r.dataset
