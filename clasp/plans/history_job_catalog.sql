-- Per job: rows, smallest and largest id, NULL texts, distinct non-NULL texts.
SELECT jobid, count(*)::BIGINT AS rows, min(id) AS first_id, max(id) AS last_id,
  count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_texts, count(DISTINCT text)::BIGINT AS distinct_texts
FROM prediction_history GROUP BY jobid
