-- Calibrated scores of model 1.  The best non-decreasing fit at a margin is the largest, over all
-- starts at or below it, of the smallest mean gold label from that start to any end at or above it.
WITH m AS (SELECT labels, max_tokens FROM models WHERE model_id = 1),
w AS (
  SELECT token, sum(weight) FILTER (m.labels[class_index + 1] = 'POSITIVE') AS positive,
         sum(weight) FILTER (m.labels[class_index + 1] = 'NEGATIVE') AS negative
  FROM token_weights, m WHERE model_id = 1 GROUP BY token
),
tok AS (
  SELECT r.row_id, unnest(list_slice(regexp_extract_all(lower(r.text), '[a-z]+'), 1, m.max_tokens)) AS token
  FROM review_corpus r, m
),
sums AS (
  SELECT row_id, coalesce(sum(positive), 0) - coalesce(sum(negative), 0) AS margin
  FROM tok JOIN w USING (token) GROUP BY row_id
),
scored AS (
  SELECT r.row_id, r.split, r.gold_label, coalesce(s.margin, 0)::DOUBLE AS margin
  FROM review_corpus r LEFT JOIN sums s USING (row_id) WHERE r.text IS NOT NULL
),
points AS (
  SELECT margin, row_number() OVER (ORDER BY margin) AS i,
         sum(sum(gold_label)) OVER (ORDER BY margin) AS good, sum(count(*)) OVER (ORDER BY margin) AS n,
         sum(gold_label) AS own_good, count(*) AS own_n
  FROM scored WHERE split = 'train' AND gold_label IN (0, 1) GROUP BY margin
),
spans AS (
  SELECT a.i AS first, b.i AS last,
         (b.good - a.good + a.own_good)::DOUBLE / (b.n - a.n + a.own_n)::DOUBLE AS mean
  FROM points a JOIN points b ON a.i <= b.i
),
least AS (
  SELECT first, last AS i,
         min(mean) OVER (PARTITION BY first ORDER BY last ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean
  FROM spans
),
fitted AS (SELECT p.margin, max(l.mean) AS share FROM least l JOIN points p USING (i) GROUP BY p.margin)
SELECT s.row_id, 1 / (1 + exp(-s.margin)) AS score,
       coalesce(f.share, (SELECT min(share) FROM fitted)) AS calibrated
FROM scored s ASOF LEFT JOIN fitted f ON s.margin >= f.margin
