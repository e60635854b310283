-- Texts whose row count or label set differs between the newest run and the run before it.
WITH jobs AS (
  SELECT jobid, row_number() OVER (ORDER BY max(id) DESC) AS k
  FROM prediction_history WHERE jobid IS NOT NULL GROUP BY jobid
),
a AS (SELECT text, count(*) AS n, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels
      FROM prediction_history WHERE jobid = (SELECT jobid FROM jobs WHERE k = 2) GROUP BY text),
b AS (SELECT text, count(*) AS n, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels
      FROM prediction_history WHERE jobid = (SELECT jobid FROM jobs WHERE k = 1) GROUP BY text),
j AS (
  SELECT CASE WHEN a.n IS NOT NULL THEN a.text ELSE b.text END AS text,
    coalesce(a.n, 0)::BIGINT AS count_a, coalesce(b.n, 0)::BIGINT AS count_b,
    coalesce(a.labels, []::VARCHAR[]) AS labels_a, coalesce(b.labels, []::VARCHAR[]) AS labels_b
  FROM a FULL OUTER JOIN b ON a.text IS NOT DISTINCT FROM b.text
)
SELECT * FROM j WHERE count_a <> count_b OR labels_a <> labels_b
