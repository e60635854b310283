-- Texts with two or more distinct non-NULL labels in the history.
SELECT text, list_sort(list(DISTINCT label)) AS labels, count(DISTINCT jobid)::BIGINT AS jobs, count(*)::BIGINT AS rows
FROM prediction_history WHERE text IS NOT NULL AND label IS NOT NULL
GROUP BY text HAVING count(DISTINCT label) >= 2
