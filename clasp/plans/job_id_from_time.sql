-- Submission time as yyyyMMddHHmmss and whether it equals the recorded job id.
SELECT submission_id, strftime(submitted_at, '%Y%m%d%H%M%S') AS time_id,
  strftime(submitted_at, '%Y%m%d%H%M%S') = job_id AS matches
FROM submissions
