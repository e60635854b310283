-- Rows per (jobid, label) and the share of the job's rows.
SELECT jobid, label, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER (PARTITION BY jobid) AS share
FROM prediction_history GROUP BY jobid, label
