-- Rows beyond the first n/copies of each (text, label) pair in jobs appended several times.
WITH pairs AS (SELECT jobid, text, label, count(*) AS n FROM prediction_history GROUP BY ALL),
g AS (SELECT jobid, reduce(list(n), lambda a, b: gcd(a, b)) AS copies FROM pairs GROUP BY jobid),
r AS (
  SELECT h.id, h.jobid, p.n, g.copies,
    row_number() OVER (PARTITION BY h.jobid, h.text, h.label ORDER BY h.id) AS rn
  FROM prediction_history h
  JOIN pairs p ON p.jobid IS NOT DISTINCT FROM h.jobid AND p.text IS NOT DISTINCT FROM h.text AND p.label IS NOT DISTINCT FROM h.label
  JOIN g ON g.jobid IS NOT DISTINCT FROM h.jobid
  WHERE g.copies >= 2
)
SELECT id, jobid FROM r WHERE rn > n / copies
