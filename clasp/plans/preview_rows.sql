-- First 10 rows by id of the newest job, texts cut to 40 characters.
SELECT id, substring(text, 1, 40) AS text_preview, label FROM prediction_history
WHERE jobid IN (SELECT jobid FROM prediction_history WHERE jobid IS NOT NULL GROUP BY jobid ORDER BY max(id) DESC LIMIT 1) ORDER BY id LIMIT 10
