-- The history with its rows numbered anew, from 1, in the order of their ids.
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, text, label, jobid
FROM prediction_history
