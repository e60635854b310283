-- Job ids with two or more submissions.
SELECT job_id, count(*)::BIGINT AS submissions, count(DISTINCT coalesce(dataset_name, file_path))::BIGINT AS inputs,
  min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM submissions GROUP BY job_id HAVING count(*) >= 2
