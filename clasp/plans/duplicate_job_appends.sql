-- Jobs whose (text, label) pair counts share a common divisor of at least 2.
WITH pairs AS (SELECT jobid, text, label, count(*) AS n FROM prediction_history GROUP BY ALL),
g AS (SELECT jobid, sum(n)::BIGINT AS rows, count(*)::BIGINT AS pairs, reduce(list(n), lambda a, b: gcd(a, b))::BIGINT AS copies FROM pairs GROUP BY jobid)
SELECT * FROM g WHERE copies >= 2
