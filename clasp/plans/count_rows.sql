-- History rows, distinct non-NULL jobs and rows with NULL text.
SELECT count(*)::BIGINT AS rows, count(DISTINCT jobid)::BIGINT AS jobs, count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_texts
FROM prediction_history
