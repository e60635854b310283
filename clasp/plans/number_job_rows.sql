-- 0-based position of each row within its job in id order.
SELECT id, jobid, (row_number() OVER (PARTITION BY jobid ORDER BY id) - 1)::BIGINT AS ordinal FROM prediction_history
