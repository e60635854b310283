-- Rows of the two jobs holding the largest ids.
SELECT id, jobid, text, label FROM prediction_history WHERE jobid IN (SELECT jobid FROM prediction_history WHERE jobid IS NOT NULL GROUP BY jobid ORDER BY max(id) DESC LIMIT 2)
