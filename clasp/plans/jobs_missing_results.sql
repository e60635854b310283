-- Per submitted job: upload present (own jobs), part files and history rows.
WITH jobs AS (SELECT job_id, bool_or(source = 'own') AS own FROM submissions GROUP BY job_id)
SELECT j.job_id,
  CASE WHEN j.own THEN EXISTS (SELECT 1 FROM upload_files u WHERE u.path = 'streamlit-data/' || j.job_id || '_test.csv') END AS upload_present,
  (SELECT count(*) FROM result_parts p WHERE regexp_extract(p.path, '(?:^|/)spark-result/([^/]*)/', 1) = j.job_id)::BIGINT AS part_files,
  (SELECT count(*) FROM prediction_history h WHERE h.jobid = j.job_id)::BIGINT AS history_rows
FROM jobs j
