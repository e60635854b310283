-- Staged-input path, result folder and merged-result path of every submission.
SELECT submission_id,
  CASE WHEN source = 'hf' THEN 's3a://svc-bucket/test-data/' || job_id || '_' || dataset_name || '.csv'
       WHEN source = 'own' THEN regexp_replace(regexp_replace(file_path, '^s3://', 's3a://'), 'streamlit-data', 'test-data')
  END AS staged_path,
  's3a://svc-bucket/spark-result/' || job_id || '/' AS result_folder,
  's3://svc-bucket/result/' || job_id || '.csv' AS merged_path
FROM submissions
