-- Models with a positive and a negative label, ranked per dataset by the share of gold pairs they order rightly.
WITH m AS (
  SELECT model_id, max_tokens, list_transform(labels, lambda x: lower(x)) AS names FROM models
  WHERE len(list_filter(labels, lambda x: lower(x) = 'positive')) = 1
    AND len(list_filter(labels, lambda x: lower(x) = 'negative')) = 1
),
w AS (
  SELECT model_id, token, sum(CASE names[class_index + 1] WHEN 'positive' THEN weight WHEN 'negative' THEN -weight END) AS weight
  FROM token_weights JOIN m USING (model_id) GROUP BY ALL
),
r AS (SELECT row_id, dataset, gold_label, text FROM review_corpus WHERE gold_label IN (0, 1) AND text IS NOT NULL),
tok AS (
  SELECT row_id, model_id, unnest(list_slice(regexp_extract_all(lower(text), '[a-z]+'), 1, max_tokens)) AS token FROM r, m
),
sums AS (SELECT row_id, model_id, sum(weight) AS margin FROM tok JOIN w USING (model_id, token) GROUP BY ALL),
margins AS (
  SELECT r.dataset, m.model_id, r.gold_label, coalesce(s.margin, 0) AS margin, count(*) AS n
  FROM r CROSS JOIN m LEFT JOIN sums s ON s.row_id = r.row_id AND s.model_id = m.model_id GROUP BY ALL
),
pairs AS (
  SELECT g.dataset, g.model_id,
         sum(g.n * b.n * CASE WHEN g.margin > b.margin THEN 1.0 WHEN g.margin = b.margin THEN 0.5 ELSE 0 END)::DOUBLE
           / sum(g.n * b.n)::DOUBLE AS auc
  FROM margins g JOIN margins b ON g.dataset = b.dataset AND g.model_id = b.model_id
  WHERE g.gold_label = 1 AND b.gold_label = 0 GROUP BY ALL
),
totals AS (
  SELECT dataset, model_id, sum(n)::BIGINT AS rows,
         (sum(n) FILTER ((margin > 0) = (gold_label = 1)))::DOUBLE / sum(n)::DOUBLE AS accuracy
  FROM margins GROUP BY ALL
)
SELECT t.dataset, t.model_id, t.rows, coalesce(t.accuracy, 0) AS accuracy, p.auc,
       row_number() OVER (PARTITION BY t.dataset ORDER BY round(p.auc, 12) DESC NULLS LAST, t.model_id)::INT AS rank
FROM totals t LEFT JOIN pairs p USING (dataset, model_id)
